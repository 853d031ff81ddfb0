-- Per athlete and edition: position among the athlete's editions, distinct medals, and the previous edition with its medals.
WITH r AS (SELECT *, CASE lower(trim(medal, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) WHEN 'gold' THEN 'Gold' WHEN 'silver' THEN 'Silver' WHEN 'bronze' THEN 'Bronze' END AS kind FROM athlete_event_results WHERE athlete_id IS NOT NULL),
e AS (
  SELECT athlete_id, edition_id,
         count(DISTINCT CASE WHEN kind IS NOT NULL THEN CAST(result_id AS VARCHAR) || '|' || kind END) AS medals
  FROM r GROUP BY athlete_id, edition_id)
SELECT athlete_id, edition_id,
       CAST(row_number() OVER w AS INTEGER) AS n,
       medals,
       lag(edition_id) OVER w AS prev_edition_id,
       lag(medals) OVER w AS prev_medals
FROM e
WINDOW w AS (PARTITION BY athlete_id ORDER BY edition_id)
