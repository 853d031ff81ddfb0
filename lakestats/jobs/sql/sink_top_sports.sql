-- The ten sports with most sink rows, ties broken by sport.
WITH c AS (SELECT sport, count(*) AS count FROM enriched_athlete_stats GROUP BY sport)
SELECT CAST(row_number() OVER (ORDER BY count DESC, sport) AS INTEGER) AS rank, sport, count
FROM c ORDER BY count DESC, sport LIMIT 10
