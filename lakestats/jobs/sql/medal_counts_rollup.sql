-- Distinct medals per country and sport (level 2), per country (level 1) and in total (level 0).
WITH medals AS (
  SELECT DISTINCT edition_id, country_noc, sport, result_id, CASE lower(trim(medal, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) WHEN 'gold' THEN 'Gold' WHEN 'silver' THEN 'Silver' WHEN 'bronze' THEN 'Bronze' END AS kind
  FROM athlete_event_results
  WHERE country_noc IS NOT NULL AND CASE lower(trim(medal, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) WHEN 'gold' THEN 'Gold' WHEN 'silver' THEN 'Silver' WHEN 'bronze' THEN 'Bronze' END IS NOT NULL)
SELECT CAST(2 - grouping(country_noc) - grouping(sport) AS INTEGER) AS level,
       country_noc, sport, count(*) AS medals
FROM medals
GROUP BY ROLLUP (country_noc, sport)
