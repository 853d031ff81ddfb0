-- Athlete ids whose biography rows give more than one distinct strict height or weight.
WITH p AS (SELECT athlete_id, CASE WHEN regexp_full_match(height, '[0-9]+([.][0-9]+)?(\r\n|\n|\r|\x{85}|\x{2028}|\x{2029})?') THEN CAST(regexp_extract(height, '^[0-9]+([.][0-9]+)?', 0) AS FLOAT) END AS h, CASE WHEN regexp_full_match(weight, '[0-9]+([.][0-9]+)?(\r\n|\n|\r|\x{85}|\x{2028}|\x{2029})?') THEN CAST(regexp_extract(weight, '^[0-9]+([.][0-9]+)?', 0) AS FLOAT) END AS w FROM athlete_bio)
SELECT athlete_id, count(*) AS rows, min(h) AS min_height, max(h) AS max_height,
       min(w) AS min_weight, max(w) AS max_weight
FROM p
GROUP BY athlete_id
HAVING count(DISTINCT h) > 1 OR count(DISTINCT w) > 1
