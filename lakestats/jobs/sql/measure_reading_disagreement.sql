-- Height and weight texts read differently by the stream (strict, raw text) and the gold step (lenient, cleaned text), with the rows carrying each text.
WITH texts AS (SELECT 'height' AS measure, height AS text FROM athlete_bio
               UNION ALL SELECT 'weight' AS measure, weight AS text FROM athlete_bio),
counted AS (SELECT measure, text, count(*) AS rows FROM texts GROUP BY measure, text),
read AS (SELECT measure, text,
                CASE WHEN regexp_full_match(text, '[0-9]+([.][0-9]+)?(\r\n|\n|\r|\x{85}|\x{2028}|\x{2029})?') THEN CAST(regexp_extract(text, '^[0-9]+([.][0-9]+)?', 0) AS FLOAT) END AS stream_value,
                TRY_CAST(NULLIF(regexp_extract(regexp_replace(text, '[^a-zA-Z0-9,.\\"''\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g'), '[0-9]+[.]?[0-9]*', 0), '') AS FLOAT) AS gold_value,
                rows
         FROM counted)
SELECT measure, text, stream_value, gold_value,
       CASE WHEN stream_value IS NULL THEN 'gold_only' WHEN gold_value IS NULL THEN 'stream_only' ELSE 'different' END AS reading,
       rows
FROM read
WHERE stream_value IS DISTINCT FROM gold_value
