-- Biography rows with strictly numeric, positive height and weight; measures as floats.
WITH parsed AS (
  SELECT athlete_id, name, sex, born,
         CASE WHEN regexp_full_match(height, '[0-9]+([.][0-9]+)?(\r\n|\n|\r|\x{85}|\x{2028}|\x{2029})?') THEN CAST(regexp_extract(height, '^[0-9]+([.][0-9]+)?', 0) AS FLOAT) END AS height,
         CASE WHEN regexp_full_match(weight, '[0-9]+([.][0-9]+)?(\r\n|\n|\r|\x{85}|\x{2028}|\x{2029})?') THEN CAST(regexp_extract(weight, '^[0-9]+([.][0-9]+)?', 0) AS FLOAT) END AS weight,
         country, country_noc
  FROM athlete_bio)
SELECT * FROM parsed WHERE height > 0 AND weight > 0
