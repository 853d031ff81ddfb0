-- Biographies of athletes with no result row: row count and the country code when all rows agree.
SELECT athlete_id, count(*) AS bio_rows,
       CASE WHEN count(DISTINCT country_noc) = 1 AND count(country_noc) = count(*)
            THEN max(country_noc) END AS country_noc
FROM athlete_bio b
WHERE NOT EXISTS (SELECT 1 FROM athlete_event_results r WHERE r.athlete_id = b.athlete_id)
GROUP BY athlete_id
