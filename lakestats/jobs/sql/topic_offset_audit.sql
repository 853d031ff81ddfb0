-- Per topic partition: offset range, messages, missing offsets and repeated offsets.
SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset,
       count(*) AS messages,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing,
       count(*) - count(DISTINCT "offset") AS repeated
FROM result_messages GROUP BY topic, "partition"
