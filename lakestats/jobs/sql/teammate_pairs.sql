-- Unordered athlete pairs sharing team results: shared results and the first edition among them.
WITH team AS (SELECT * FROM athlete_event_results WHERE is_team_sport AND athlete_id IS NOT NULL),
members AS (SELECT DISTINCT result_id, athlete_id FROM team),
first_edition AS (SELECT result_id, min(edition_id) AS edition_id FROM team GROUP BY result_id)
SELECT a.athlete_id AS athlete_a, b.athlete_id AS athlete_b, count(*) AS shared,
       min(f.edition_id) AS first_edition_id
FROM members a
JOIN members b ON a.result_id = b.result_id AND a.athlete_id < b.athlete_id
JOIN first_edition f ON f.result_id = a.result_id
GROUP BY a.athlete_id, b.athlete_id
