-- All biography rows, rows kept by the strict filter, and the kept percent rounded half up to one decimal.
WITH counts AS (
  SELECT count(*) AS rows_total,
         count(*) FILTER (WHERE CASE WHEN regexp_full_match(height, '[0-9]+([.][0-9]+)?(\r\n|\n|\r|\x{85}|\x{2028}|\x{2029})?') THEN CAST(regexp_extract(height, '^[0-9]+([.][0-9]+)?', 0) AS FLOAT) END > 0 AND CASE WHEN regexp_full_match(weight, '[0-9]+([.][0-9]+)?(\r\n|\n|\r|\x{85}|\x{2028}|\x{2029})?') THEN CAST(regexp_extract(weight, '^[0-9]+([.][0-9]+)?', 0) AS FLOAT) END > 0) AS rows_valid
  FROM athlete_bio)
SELECT rows_total, rows_valid,
       CASE WHEN rows_total > 0
            THEN CAST((2000 * rows_valid + rows_total) // (2 * rows_total) AS DOUBLE) / 10 END AS pct_valid
FROM counts
