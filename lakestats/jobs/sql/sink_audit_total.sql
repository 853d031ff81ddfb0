-- Total rows of the statistics sink.
SELECT count(*) AS rows FROM enriched_athlete_stats
