-- Per team result: distinct members, rows without athlete id, rows and distinct editions.
SELECT result_id, count(DISTINCT athlete_id) AS members,
       count(*) FILTER (WHERE athlete_id IS NULL) AS unknown_members,
       count(*) AS rows, count(DISTINCT edition_id) AS editions
FROM athlete_event_results WHERE is_team_sport GROUP BY result_id
