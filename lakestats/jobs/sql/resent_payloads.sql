-- Payloads (value bytes) stored more than once on the topic, with copies, first and last producer time, the span in seconds and whether it exceeds 45 days.
WITH per_payload AS (
  SELECT value, count(*) AS copies, min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
  FROM result_messages GROUP BY value HAVING count(*) > 1)
SELECT sha256(value) AS payload_sha256, copies, first_timestamp, last_timestamp,
       (epoch_us(last_timestamp) - epoch_us(first_timestamp)) / 1e6 AS span_seconds,
       (epoch_us(last_timestamp) - epoch_us(first_timestamp)) / 1e6 > 45 * 86400.0 AS beyond_horizon
FROM per_payload
