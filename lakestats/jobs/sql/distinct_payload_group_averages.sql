-- The enrichment averages with each distinct message payload counted once, without the processing-time column.
WITH decoded AS (
  SELECT *, try(decode(value)) AS txt FROM (SELECT DISTINCT value FROM result_messages)),
objects AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS obj
  FROM decoded),
e AS (SELECT CASE WHEN json_type(obj, '$.athlete_id') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(CAST(json_extract(obj, '$.athlete_id') AS VARCHAR) AS BIGINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(CAST(json_extract(obj, '$.athlete_id') AS VARCHAR) AS INTEGER) END AS athlete_id, json_extract_string(obj, '$.sport') AS sport, json_extract_string(obj, '$.medal') AS medal, json_extract_string(obj, '$.country_noc') AS country_noc, json_extract_string(obj, '$.event') AS event FROM objects),
vb AS (SELECT athlete_id, sex, CASE WHEN regexp_full_match(height, '[0-9]+([.][0-9]+)?(\r\n|\n|\r|\x{85}|\x{2028}|\x{2029})?') THEN CAST(regexp_extract(height, '^[0-9]+([.][0-9]+)?', 0) AS FLOAT) END AS h, CASE WHEN regexp_full_match(weight, '[0-9]+([.][0-9]+)?(\r\n|\n|\r|\x{85}|\x{2028}|\x{2029})?') THEN CAST(regexp_extract(weight, '^[0-9]+([.][0-9]+)?', 0) AS FLOAT) END AS w FROM athlete_bio),
valid AS (SELECT * FROM vb WHERE h > 0 AND w > 0),
pairs AS (SELECT e.sport, CASE WHEN e.medal IS NULL OR e.medal IN ('nan', '') THEN 'No Medal' ELSE e.medal END AS medal, valid.sex, e.country_noc, valid.h, valid.w
          FROM e JOIN valid ON e.athlete_id = valid.athlete_id)
SELECT sport, medal, sex, country_noc, avg(h) AS avg_height, avg(w) AS avg_weight
FROM pairs GROUP BY sport, medal, sex, country_noc
