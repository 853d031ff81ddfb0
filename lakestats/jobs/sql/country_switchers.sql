-- Athletes with results for at least two country codes, the codes in ascending order, and the edition range.
SELECT athlete_id, list_sort(list(DISTINCT country_noc)) AS countries,
       CAST(count(DISTINCT country_noc) AS INTEGER) AS n,
       min(edition_id) AS first_edition_id, max(edition_id) AS last_edition_id
FROM athlete_event_results
WHERE athlete_id IS NOT NULL AND country_noc IS NOT NULL
GROUP BY athlete_id
HAVING count(DISTINCT country_noc) >= 2
