-- Countries of each edition ranked by gold, then silver, then bronze; ties share a rank.
WITH medals AS (
  SELECT DISTINCT edition_id, country_noc, result_id, CASE lower(trim(medal, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) WHEN 'gold' THEN 'Gold' WHEN 'silver' THEN 'Silver' WHEN 'bronze' THEN 'Bronze' END AS kind
  FROM athlete_event_results
  WHERE country_noc IS NOT NULL AND CASE lower(trim(medal, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) WHEN 'gold' THEN 'Gold' WHEN 'silver' THEN 'Silver' WHEN 'bronze' THEN 'Bronze' END IS NOT NULL),
tab AS (
  SELECT edition_id, country_noc,
         count(*) FILTER (WHERE kind = 'Gold') AS gold,
         count(*) FILTER (WHERE kind = 'Silver') AS silver,
         count(*) FILTER (WHERE kind = 'Bronze') AS bronze,
         count(*) AS total
  FROM medals GROUP BY edition_id, country_noc)
SELECT edition_id, country_noc, gold, silver, bronze,
       CAST(rank() OVER (PARTITION BY edition_id ORDER BY gold DESC, silver DESC, bronze DESC) AS INTEGER) AS rank
FROM tab
