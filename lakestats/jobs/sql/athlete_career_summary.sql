-- Per athlete: distinct entries, editions and sports, first and last edition, distinct medal results by kind.
WITH r AS (SELECT *, CASE lower(trim(medal, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) WHEN 'gold' THEN 'Gold' WHEN 'silver' THEN 'Silver' WHEN 'bronze' THEN 'Bronze' END AS kind FROM athlete_event_results WHERE athlete_id IS NOT NULL)
SELECT athlete_id,
       count(DISTINCT result_id) AS entries,
       count(DISTINCT edition_id) AS editions,
       count(DISTINCT sport) AS sports,
       min(edition_id) AS first_edition_id,
       max(edition_id) AS last_edition_id,
       count(DISTINCT CASE WHEN kind = 'Gold' THEN result_id END) AS gold,
       count(DISTINCT CASE WHEN kind = 'Silver' THEN result_id END) AS silver,
       count(DISTINCT CASE WHEN kind = 'Bronze' THEN result_id END) AS bronze
FROM r GROUP BY athlete_id
