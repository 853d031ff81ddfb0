-- Athlete ids with more than one biography row: row count and distinct rows (all ten columns, nulls equal).
SELECT athlete_id, count(*) AS rows,
       count(DISTINCT row(name, sex, born, height, weight, country, country_noc, description, special_notes)) AS distinct_rows
FROM athlete_bio
GROUP BY athlete_id
HAVING count(*) > 1
