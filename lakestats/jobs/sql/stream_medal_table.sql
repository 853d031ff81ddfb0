-- Medal table per edition and country over the distinct medals of the parsed messages.
WITH decoded AS (
  SELECT *, try(decode(value)) AS txt FROM result_messages),
objects AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS obj
  FROM decoded),
p AS (SELECT CASE WHEN json_type(obj, '$.edition_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(CAST(json_extract(obj, '$.edition_id') AS VARCHAR) AS BIGINT) END AS edition_id, CASE WHEN json_type(obj, '$.result_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(CAST(json_extract(obj, '$.result_id') AS VARCHAR) AS BIGINT) END AS result_id, CASE WHEN json_type(obj, '$.athlete_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(CAST(json_extract(obj, '$.athlete_id') AS VARCHAR) AS BIGINT) END AS athlete_id, json_extract_string(obj, '$.sport') AS sport, json_extract_string(obj, '$.event') AS event, json_extract_string(obj, '$.medal') AS medal, json_extract_string(obj, '$.country_noc') AS country_noc FROM objects),
medals AS (
  SELECT DISTINCT edition_id, country_noc, result_id, CASE lower(trim(medal, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) WHEN 'gold' THEN 'Gold' WHEN 'silver' THEN 'Silver' WHEN 'bronze' THEN 'Bronze' END AS kind FROM p
  WHERE edition_id IS NOT NULL AND result_id IS NOT NULL AND country_noc IS NOT NULL
    AND CASE lower(trim(medal, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) WHEN 'gold' THEN 'Gold' WHEN 'silver' THEN 'Silver' WHEN 'bronze' THEN 'Bronze' END IS NOT NULL)
SELECT edition_id, country_noc,
       count(*) FILTER (WHERE kind = 'Gold') AS gold,
       count(*) FILTER (WHERE kind = 'Silver') AS silver,
       count(*) FILTER (WHERE kind = 'Bronze') AS bronze,
       count(*) AS total
FROM medals GROUP BY edition_id, country_noc
