-- Per biography column: rows, nulls, blank text, 'nan' text and, for height and weight, other text the strict reading rejects.
SELECT 'athlete_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE athlete_id IS NULL) AS nulls,
       count(*) FILTER (WHERE trim(CAST(athlete_id AS VARCHAR), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) = '') AS blanks,
       count(*) FILTER (WHERE lower(trim(CAST(athlete_id AS VARCHAR), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) = 'nan') AS nan_texts,
       CAST(NULL AS BIGINT) AS unreadable
FROM athlete_bio
UNION ALL
SELECT 'name' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE name IS NULL) AS nulls,
       count(*) FILTER (WHERE trim(CAST(name AS VARCHAR), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) = '') AS blanks,
       count(*) FILTER (WHERE lower(trim(CAST(name AS VARCHAR), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) = 'nan') AS nan_texts,
       CAST(NULL AS BIGINT) AS unreadable
FROM athlete_bio
UNION ALL
SELECT 'sex' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE sex IS NULL) AS nulls,
       count(*) FILTER (WHERE trim(CAST(sex AS VARCHAR), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) = '') AS blanks,
       count(*) FILTER (WHERE lower(trim(CAST(sex AS VARCHAR), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) = 'nan') AS nan_texts,
       CAST(NULL AS BIGINT) AS unreadable
FROM athlete_bio
UNION ALL
SELECT 'born' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE born IS NULL) AS nulls,
       count(*) FILTER (WHERE trim(CAST(born AS VARCHAR), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) = '') AS blanks,
       count(*) FILTER (WHERE lower(trim(CAST(born AS VARCHAR), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) = 'nan') AS nan_texts,
       CAST(NULL AS BIGINT) AS unreadable
FROM athlete_bio
UNION ALL
SELECT 'height' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE height IS NULL) AS nulls,
       count(*) FILTER (WHERE trim(CAST(height AS VARCHAR), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) = '') AS blanks,
       count(*) FILTER (WHERE lower(trim(CAST(height AS VARCHAR), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) = 'nan') AS nan_texts,
       count(*) FILTER (WHERE height IS NOT NULL AND trim(CAST(height AS VARCHAR), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) <> '' AND lower(trim(CAST(height AS VARCHAR), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) <> 'nan' AND (CASE WHEN regexp_full_match(height, '[0-9]+([.][0-9]+)?(\r\n|\n|\r|\x{85}|\x{2028}|\x{2029})?') THEN CAST(regexp_extract(height, '^[0-9]+([.][0-9]+)?', 0) AS FLOAT) END) IS NULL) AS unreadable
FROM athlete_bio
UNION ALL
SELECT 'weight' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE weight IS NULL) AS nulls,
       count(*) FILTER (WHERE trim(CAST(weight AS VARCHAR), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) = '') AS blanks,
       count(*) FILTER (WHERE lower(trim(CAST(weight AS VARCHAR), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) = 'nan') AS nan_texts,
       count(*) FILTER (WHERE weight IS NOT NULL AND trim(CAST(weight AS VARCHAR), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) <> '' AND lower(trim(CAST(weight AS VARCHAR), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) <> 'nan' AND (CASE WHEN regexp_full_match(weight, '[0-9]+([.][0-9]+)?(\r\n|\n|\r|\x{85}|\x{2028}|\x{2029})?') THEN CAST(regexp_extract(weight, '^[0-9]+([.][0-9]+)?', 0) AS FLOAT) END) IS NULL) AS unreadable
FROM athlete_bio
UNION ALL
SELECT 'country' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE country IS NULL) AS nulls,
       count(*) FILTER (WHERE trim(CAST(country AS VARCHAR), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) = '') AS blanks,
       count(*) FILTER (WHERE lower(trim(CAST(country AS VARCHAR), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) = 'nan') AS nan_texts,
       CAST(NULL AS BIGINT) AS unreadable
FROM athlete_bio
UNION ALL
SELECT 'country_noc' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE country_noc IS NULL) AS nulls,
       count(*) FILTER (WHERE trim(CAST(country_noc AS VARCHAR), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) = '') AS blanks,
       count(*) FILTER (WHERE lower(trim(CAST(country_noc AS VARCHAR), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) = 'nan') AS nan_texts,
       CAST(NULL AS BIGINT) AS unreadable
FROM athlete_bio
UNION ALL
SELECT 'description' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE description IS NULL) AS nulls,
       count(*) FILTER (WHERE trim(CAST(description AS VARCHAR), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) = '') AS blanks,
       count(*) FILTER (WHERE lower(trim(CAST(description AS VARCHAR), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) = 'nan') AS nan_texts,
       CAST(NULL AS BIGINT) AS unreadable
FROM athlete_bio
UNION ALL
SELECT 'special_notes' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE special_notes IS NULL) AS nulls,
       count(*) FILTER (WHERE trim(CAST(special_notes AS VARCHAR), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) = '') AS blanks,
       count(*) FILTER (WHERE lower(trim(CAST(special_notes AS VARCHAR), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) = 'nan') AS nan_texts,
       CAST(NULL AS BIGINT) AS unreadable
FROM athlete_bio
