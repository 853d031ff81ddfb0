-- Sink rows per medal text.
SELECT medal, count(*) AS count FROM enriched_athlete_stats GROUP BY medal
