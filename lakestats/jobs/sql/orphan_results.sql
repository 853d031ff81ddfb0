-- Result rows without a biography (or without an athlete id), per sport.
WITH o AS (
  SELECT sport, athlete_id FROM athlete_event_results r
  WHERE r.athlete_id IS NULL
     OR NOT EXISTS (SELECT 1 FROM athlete_bio b WHERE b.athlete_id = r.athlete_id))
SELECT sport, count(*) AS orphan_rows,
       count(*) FILTER (WHERE athlete_id IS NULL) AS null_id_rows,
       count(DISTINCT athlete_id) AS orphan_athletes
FROM o GROUP BY sport
