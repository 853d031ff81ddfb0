-- Messages whose producer time is below the greatest time of smaller offsets in their partition, with the lateness in seconds.
WITH h AS (
  SELECT topic, "partition", "offset", "timestamp",
         max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high
  FROM result_messages)
SELECT topic, "partition", "offset", "timestamp",
       (epoch_us(high) - epoch_us("timestamp")) / 1e6 AS lateness_seconds
FROM h WHERE high IS NOT NULL AND "timestamp" < high
