-- Per athlete, the message with the greatest time, then partition, then offset.
WITH decoded AS (
  SELECT *, try(decode(value)) AS txt FROM result_messages),
objects AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS obj
  FROM decoded),
p AS (SELECT CASE WHEN json_type(obj, '$.edition_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(CAST(json_extract(obj, '$.edition_id') AS VARCHAR) AS BIGINT) END AS edition_id, CASE WHEN json_type(obj, '$.result_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(CAST(json_extract(obj, '$.result_id') AS VARCHAR) AS BIGINT) END AS result_id, CASE WHEN json_type(obj, '$.athlete_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(CAST(json_extract(obj, '$.athlete_id') AS VARCHAR) AS BIGINT) END AS athlete_id, json_extract_string(obj, '$.sport') AS sport, json_extract_string(obj, '$.event') AS event, json_extract_string(obj, '$.medal') AS medal, json_extract_string(obj, '$.country_noc') AS country_noc, "timestamp", "partition", "offset" FROM objects),
k AS (SELECT *, row_number() OVER (PARTITION BY athlete_id
                                   ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
      FROM p WHERE athlete_id IS NOT NULL)
SELECT athlete_id, edition_id, result_id, sport, event, medal, country_noc,
       "timestamp", "partition", "offset"
FROM k WHERE rn = 1
