-- Row counts of every batch stage: bronze, silver, joined pairs, complete pairs, gold groups.
WITH sb AS (SELECT DISTINCT athlete_id, regexp_replace(name, '[^a-zA-Z0-9,.\\"''\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS name, regexp_replace(sex, '[^a-zA-Z0-9,.\\"''\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS sex, regexp_replace(born, '[^a-zA-Z0-9,.\\"''\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS born, regexp_replace(height, '[^a-zA-Z0-9,.\\"''\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS height, regexp_replace(weight, '[^a-zA-Z0-9,.\\"''\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS weight, regexp_replace(country, '[^a-zA-Z0-9,.\\"''\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS country, regexp_replace(country_noc, '[^a-zA-Z0-9,.\\"''\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS country_noc, regexp_replace(description, '[^a-zA-Z0-9,.\\"''\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS description, regexp_replace(special_notes, '[^a-zA-Z0-9,.\\"''\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS special_notes FROM athlete_bio),
sr AS (SELECT DISTINCT regexp_replace(edition, '[^a-zA-Z0-9,.\\"''\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS edition, edition_id, regexp_replace(country_noc, '[^a-zA-Z0-9,.\\"''\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS country_noc, regexp_replace(sport, '[^a-zA-Z0-9,.\\"''\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS sport, regexp_replace(event, '[^a-zA-Z0-9,.\\"''\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS event, result_id, regexp_replace(athlete, '[^a-zA-Z0-9,.\\"''\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS athlete, athlete_id, regexp_replace(pos, '[^a-zA-Z0-9,.\\"''\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS pos, regexp_replace(medal, '[^a-zA-Z0-9,.\\"''\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS medal, is_team_sport FROM athlete_event_results),
b AS (SELECT athlete_id, sex, TRY_CAST(NULLIF(regexp_extract(height, '[0-9]+[.]?[0-9]*', 0), '') AS FLOAT) AS h, TRY_CAST(NULLIF(regexp_extract(weight, '[0-9]+[.]?[0-9]*', 0), '') AS FLOAT) AS w FROM sb),
pairs AS (SELECT sr.sport, sr.medal, b.sex, sr.country_noc, b.h, b.w
          FROM sr JOIN b ON sr.athlete_id = b.athlete_id),
complete AS (SELECT * FROM pairs
             WHERE w IS NOT NULL AND h IS NOT NULL AND sport IS NOT NULL AND medal IS NOT NULL
               AND sex IS NOT NULL AND country_noc IS NOT NULL),
gold AS (SELECT sport, medal, sex, country_noc, avg(w) AS avg_weight, avg(h) AS avg_height
         FROM complete GROUP BY sport, medal, sex, country_noc)
SELECT 'bronze_bio' AS stage, (SELECT count(*) FROM athlete_bio) AS rows
UNION ALL SELECT 'bronze_results', (SELECT count(*) FROM athlete_event_results)
UNION ALL SELECT 'silver_bio', (SELECT count(*) FROM sb)
UNION ALL SELECT 'silver_results', (SELECT count(*) FROM sr)
UNION ALL SELECT 'joined', (SELECT count(*) FROM pairs)
UNION ALL SELECT 'complete', (SELECT count(*) FROM complete)
UNION ALL SELECT 'gold', (SELECT count(*) FROM gold)
