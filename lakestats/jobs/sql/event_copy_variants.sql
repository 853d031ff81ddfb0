-- Result entries stored under several event texts that differ only by a trailing copy marker or surrounding space.
SELECT edition_id, result_id, athlete_id, regexp_replace(trim(event, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)), '(\*|†| \(!\))$', '') AS event_name,
       list_sort(list(DISTINCT event)) AS variants, count(*) AS rows
FROM athlete_event_results
GROUP BY edition_id, result_id, athlete_id, regexp_replace(trim(event, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)), '(\*|†| \(!\))$', '')
HAVING count(DISTINCT event) > 1
