-- Rows before and after the silver step per table, and how many identical rows it removed.
WITH sb AS (SELECT DISTINCT athlete_id, regexp_replace(name, '[^a-zA-Z0-9,.\\"''\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS name, regexp_replace(sex, '[^a-zA-Z0-9,.\\"''\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS sex, regexp_replace(born, '[^a-zA-Z0-9,.\\"''\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS born, regexp_replace(height, '[^a-zA-Z0-9,.\\"''\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS height, regexp_replace(weight, '[^a-zA-Z0-9,.\\"''\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS weight, regexp_replace(country, '[^a-zA-Z0-9,.\\"''\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS country, regexp_replace(country_noc, '[^a-zA-Z0-9,.\\"''\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS country_noc, regexp_replace(description, '[^a-zA-Z0-9,.\\"''\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS description, regexp_replace(special_notes, '[^a-zA-Z0-9,.\\"''\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS special_notes FROM athlete_bio),
sr AS (SELECT DISTINCT regexp_replace(edition, '[^a-zA-Z0-9,.\\"''\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS edition, edition_id, regexp_replace(country_noc, '[^a-zA-Z0-9,.\\"''\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS country_noc, regexp_replace(sport, '[^a-zA-Z0-9,.\\"''\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS sport, regexp_replace(event, '[^a-zA-Z0-9,.\\"''\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS event, result_id, regexp_replace(athlete, '[^a-zA-Z0-9,.\\"''\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS athlete, athlete_id, regexp_replace(pos, '[^a-zA-Z0-9,.\\"''\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS pos, regexp_replace(medal, '[^a-zA-Z0-9,.\\"''\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS medal, is_team_sport FROM athlete_event_results),
c AS (
  SELECT 'athlete_bio' AS table_name, (SELECT count(*) FROM athlete_bio) AS rows_before,
         (SELECT count(*) FROM sb) AS rows_after
  UNION ALL
  SELECT 'athlete_event_results', (SELECT count(*) FROM athlete_event_results), (SELECT count(*) FROM sr))
SELECT table_name, rows_before, rows_after, rows_before - rows_after AS duplicates_removed FROM c
