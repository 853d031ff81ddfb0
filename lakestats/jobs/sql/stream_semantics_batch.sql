-- The stream's statistics over every result row: average height and weight per sport, medal label, sex and country over results paired with valid biographies.
WITH vb AS (SELECT athlete_id, sex, CASE WHEN regexp_full_match(height, '[0-9]+([.][0-9]+)?(\r\n|\n|\r|\x{85}|\x{2028}|\x{2029})?') THEN CAST(regexp_extract(height, '^[0-9]+([.][0-9]+)?', 0) AS FLOAT) END AS h, CASE WHEN regexp_full_match(weight, '[0-9]+([.][0-9]+)?(\r\n|\n|\r|\x{85}|\x{2028}|\x{2029})?') THEN CAST(regexp_extract(weight, '^[0-9]+([.][0-9]+)?', 0) AS FLOAT) END AS w FROM athlete_bio),
valid AS (SELECT * FROM vb WHERE h > 0 AND w > 0),
pairs AS (SELECT r.sport, CASE WHEN r.medal IS NULL OR r.medal IN ('nan', '') THEN 'No Medal' ELSE r.medal END AS medal, valid.sex, r.country_noc, valid.h, valid.w
          FROM athlete_event_results r JOIN valid ON r.athlete_id = valid.athlete_id)
SELECT sport, medal, sex, country_noc, avg(h) AS avg_height, avg(w) AS avg_weight
FROM pairs GROUP BY sport, medal, sex, country_noc
