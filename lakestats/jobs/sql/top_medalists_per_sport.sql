-- Per sport, athletes ranked by distinct medals; ranks 1 to 3 kept with ties.
WITH medals AS (
  SELECT DISTINCT sport, athlete_id, result_id, CASE lower(trim(medal, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) WHEN 'gold' THEN 'Gold' WHEN 'silver' THEN 'Silver' WHEN 'bronze' THEN 'Bronze' END AS kind
  FROM athlete_event_results
  WHERE athlete_id IS NOT NULL AND CASE lower(trim(medal, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) WHEN 'gold' THEN 'Gold' WHEN 'silver' THEN 'Silver' WHEN 'bronze' THEN 'Bronze' END IS NOT NULL),
per_athlete AS (
  SELECT sport, athlete_id, count(*) AS medals, count(*) FILTER (WHERE kind = 'Gold') AS gold
  FROM medals GROUP BY sport, athlete_id),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY sport ORDER BY medals DESC) AS rk FROM per_athlete)
SELECT sport, athlete_id, medals, gold, CAST(rk AS INTEGER) AS rank FROM ranked WHERE rk <= 3
