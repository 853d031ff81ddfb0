-- Messages whose athlete id is null or has no valid biography, per sport.
WITH decoded AS (
  SELECT *, try(decode(value)) AS txt FROM result_messages),
objects AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS obj
  FROM decoded),
e AS (SELECT CASE WHEN json_type(obj, '$.athlete_id') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(CAST(json_extract(obj, '$.athlete_id') AS VARCHAR) AS BIGINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(CAST(json_extract(obj, '$.athlete_id') AS VARCHAR) AS INTEGER) END AS athlete_id, json_extract_string(obj, '$.sport') AS sport FROM objects),
ids AS (SELECT DISTINCT athlete_id FROM athlete_bio WHERE CASE WHEN regexp_full_match(height, '[0-9]+([.][0-9]+)?(\r\n|\n|\r|\x{85}|\x{2028}|\x{2029})?') THEN CAST(regexp_extract(height, '^[0-9]+([.][0-9]+)?', 0) AS FLOAT) END > 0 AND CASE WHEN regexp_full_match(weight, '[0-9]+([.][0-9]+)?(\r\n|\n|\r|\x{85}|\x{2028}|\x{2029})?') THEN CAST(regexp_extract(weight, '^[0-9]+([.][0-9]+)?', 0) AS FLOAT) END > 0)
SELECT sport, count(*) AS unmatched, count(*) FILTER (WHERE athlete_id IS NULL) AS null_id
FROM e
WHERE athlete_id IS NULL OR NOT EXISTS (SELECT 1 FROM ids WHERE ids.athlete_id = e.athlete_id)
GROUP BY sport
