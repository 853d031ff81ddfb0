-- Position and the five typed fields of every message: a 32-bit JSON integer athlete id and four texts; nulls unless the value is a JSON object.
WITH decoded AS (
  SELECT *, try(decode(value)) AS txt FROM result_messages),
objects AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS obj
  FROM decoded)
SELECT "partition", "offset", CASE WHEN json_type(obj, '$.athlete_id') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(CAST(json_extract(obj, '$.athlete_id') AS VARCHAR) AS BIGINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(CAST(json_extract(obj, '$.athlete_id') AS VARCHAR) AS INTEGER) END AS athlete_id, json_extract_string(obj, '$.sport') AS sport, json_extract_string(obj, '$.medal') AS medal, json_extract_string(obj, '$.country_noc') AS country_noc, json_extract_string(obj, '$.event') AS event
FROM objects
