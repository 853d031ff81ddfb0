-- Results rows with every value whose text, lower-cased, is exactly 'nan' replaced by null.
SELECT CASE WHEN lower(CAST(edition AS VARCHAR)) = 'nan' THEN NULL ELSE edition END AS edition,
       CASE WHEN lower(CAST(edition_id AS VARCHAR)) = 'nan' THEN NULL ELSE edition_id END AS edition_id,
       CASE WHEN lower(CAST(country_noc AS VARCHAR)) = 'nan' THEN NULL ELSE country_noc END AS country_noc,
       CASE WHEN lower(CAST(sport AS VARCHAR)) = 'nan' THEN NULL ELSE sport END AS sport,
       CASE WHEN lower(CAST(event AS VARCHAR)) = 'nan' THEN NULL ELSE event END AS event,
       CASE WHEN lower(CAST(result_id AS VARCHAR)) = 'nan' THEN NULL ELSE result_id END AS result_id,
       CASE WHEN lower(CAST(athlete AS VARCHAR)) = 'nan' THEN NULL ELSE athlete END AS athlete,
       CASE WHEN lower(CAST(athlete_id AS VARCHAR)) = 'nan' THEN NULL ELSE athlete_id END AS athlete_id,
       CASE WHEN lower(CAST(pos AS VARCHAR)) = 'nan' THEN NULL ELSE pos END AS pos,
       CASE WHEN lower(CAST(medal AS VARCHAR)) = 'nan' THEN NULL ELSE medal END AS medal,
       CASE WHEN lower(CAST(is_team_sport AS VARCHAR)) = 'nan' THEN NULL ELSE is_team_sport END AS is_team_sport
FROM athlete_event_results
