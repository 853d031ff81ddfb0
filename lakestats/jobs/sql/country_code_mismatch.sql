-- Per athlete and result country code matching none of the athlete's biography codes: rows and distinct editions.
WITH p AS (
  SELECT athlete_id, country_noc, count(*) AS rows, count(DISTINCT edition_id) AS editions
  FROM athlete_event_results WHERE athlete_id IS NOT NULL AND country_noc IS NOT NULL
  GROUP BY athlete_id, country_noc)
SELECT athlete_id, country_noc, rows, editions FROM p
WHERE EXISTS (SELECT 1 FROM athlete_bio b WHERE b.athlete_id = p.athlete_id)
  AND NOT EXISTS (SELECT 1 FROM athlete_bio b
                  WHERE b.athlete_id = p.athlete_id AND b.country_noc = p.country_noc)
