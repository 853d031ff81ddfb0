-- Team results whose rows carry more than one medal label ('none' for no medal).
WITH t AS (SELECT result_id, coalesce(CASE lower(trim(medal, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) WHEN 'gold' THEN 'Gold' WHEN 'silver' THEN 'Silver' WHEN 'bronze' THEN 'Bronze' END, 'none') AS label FROM athlete_event_results WHERE is_team_sport)
SELECT result_id, list_sort(list(DISTINCT label)) AS labels, count(*) AS rows
FROM t GROUP BY result_id
HAVING count(DISTINCT label) >= 2
