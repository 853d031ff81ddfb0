-- Messages and messages with a 32-bit athlete id per one-hour window of the producer time.
WITH decoded AS (
  SELECT *, try(decode(value)) AS txt FROM result_messages),
objects AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS obj
  FROM decoded)
SELECT date_trunc('hour', "timestamp") AS window_start, count(*) AS messages,
       count(*) FILTER (WHERE (CASE WHEN json_type(obj, '$.athlete_id') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(CAST(json_extract(obj, '$.athlete_id') AS VARCHAR) AS BIGINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(CAST(json_extract(obj, '$.athlete_id') AS VARCHAR) AS INTEGER) END) IS NOT NULL) AS usable
FROM objects GROUP BY 1
