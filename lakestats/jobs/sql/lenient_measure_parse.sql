-- Lenient reading of height and weight text: the first number anywhere in the text, as a 32-bit float.
SELECT athlete_id, height, weight,
       TRY_CAST(NULLIF(regexp_extract(height, '[0-9]+[.]?[0-9]*', 0), '') AS FLOAT) AS height_value,
       TRY_CAST(NULLIF(regexp_extract(weight, '[0-9]+[.]?[0-9]*', 0), '') AS FLOAT) AS weight_value
FROM athlete_bio
