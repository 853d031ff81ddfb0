-- Pairs and average height and weight for every sex and medal-label combination, sub-totals and grand total included.
WITH v AS (SELECT athlete_id, sex, CASE WHEN regexp_full_match(height, '[0-9]+([.][0-9]+)?(\r\n|\n|\r|\x{85}|\x{2028}|\x{2029})?') THEN CAST(regexp_extract(height, '^[0-9]+([.][0-9]+)?', 0) AS FLOAT) END AS h, CASE WHEN regexp_full_match(weight, '[0-9]+([.][0-9]+)?(\r\n|\n|\r|\x{85}|\x{2028}|\x{2029})?') THEN CAST(regexp_extract(weight, '^[0-9]+([.][0-9]+)?', 0) AS FLOAT) END AS w FROM athlete_bio),
vb AS (SELECT * FROM v WHERE h > 0 AND w > 0),
p AS (SELECT vb.sex, CASE WHEN r.medal IS NULL OR r.medal IN ('nan', '') THEN 'No Medal' ELSE r.medal END AS medal, vb.h, vb.w
      FROM athlete_event_results r JOIN vb ON r.athlete_id = vb.athlete_id)
SELECT sex, medal, grouping(sex) = 1 AS all_sex, grouping(medal) = 1 AS all_medal,
       count(*) AS n, avg(h) AS avg_height, avg(w) AS avg_weight
FROM p GROUP BY CUBE (sex, medal)
