-- Mean, least and greatest body mass index per sport and sex over distinct (athlete, bmi) of result-biography pairs.
WITH b AS (
  SELECT athlete_id, sex, CAST(CASE WHEN regexp_full_match(height, '[0-9]+([.][0-9]+)?(\r\n|\n|\r|\x{85}|\x{2028}|\x{2029})?') THEN CAST(regexp_extract(height, '^[0-9]+([.][0-9]+)?', 0) AS FLOAT) END AS DOUBLE) AS h, CAST(CASE WHEN regexp_full_match(weight, '[0-9]+([.][0-9]+)?(\r\n|\n|\r|\x{85}|\x{2028}|\x{2029})?') THEN CAST(regexp_extract(weight, '^[0-9]+([.][0-9]+)?', 0) AS FLOAT) END AS DOUBLE) AS w
  FROM athlete_bio),
m AS (SELECT DISTINCT athlete_id, sex, w / ((h / 100) * (h / 100)) AS bmi
      FROM b WHERE sex IS NOT NULL AND h > 0 AND w > 0),
s AS (SELECT DISTINCT athlete_id, sport FROM athlete_event_results WHERE athlete_id IS NOT NULL),
p AS (SELECT DISTINCT s.sport, m.sex, m.athlete_id, m.bmi FROM s JOIN m ON s.athlete_id = m.athlete_id)
SELECT sport, sex, count(DISTINCT athlete_id) AS athletes, avg(bmi) AS avg_bmi,
       min(bmi) AS min_bmi, max(bmi) AS max_bmi
FROM p GROUP BY sport, sex
