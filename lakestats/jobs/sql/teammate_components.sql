-- Connected components of athletes linked by shared team results: smallest athlete id of the component and its size.
WITH RECURSIVE team AS (SELECT * FROM athlete_event_results WHERE is_team_sport AND athlete_id IS NOT NULL),
members AS (SELECT DISTINCT result_id, athlete_id FROM team),
edges AS (SELECT DISTINCT a.athlete_id AS src, b.athlete_id AS dst
          FROM members a JOIN members b ON a.result_id = b.result_id),
reach(src, dst) AS (
  SELECT src, dst FROM edges
  UNION
  SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src)
SELECT src AS athlete_id, min(dst) AS component, count(DISTINCT dst) AS size
FROM reach GROUP BY src
