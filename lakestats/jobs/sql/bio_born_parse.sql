-- Birth date ('D Month YYYY' at the start, or a whole ISO date), birth year, circa flag and place of every biography row.
WITH b AS (SELECT athlete_id, born, trim(born, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS t FROM athlete_bio),
d AS (SELECT *, CASE WHEN regexp_matches(t, '^([0-9]{1,2}) ([A-Za-z]+) ([0-9]{4})([^0-9]|$)')
            AND list_position(['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august', 'september', 'october', 'november', 'december'], lower(regexp_extract(t, '^([0-9]{1,2}) ([A-Za-z]+) ([0-9]{4})([^0-9]|$)', 2))) IS NOT NULL
            THEN CAST(try_strptime(regexp_extract(t, '^([0-9]{1,2}) ([A-Za-z]+) ([0-9]{4})([^0-9]|$)', 3) || '-'
                 || list_position(['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august', 'september', 'october', 'november', 'december'], lower(regexp_extract(t, '^([0-9]{1,2}) ([A-Za-z]+) ([0-9]{4})([^0-9]|$)', 2)))
                 || '-' || regexp_extract(t, '^([0-9]{1,2}) ([A-Za-z]+) ([0-9]{4})([^0-9]|$)', 1), '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(t, '%Y-%m-%d') AS DATE) END AS birth_date FROM b)
SELECT athlete_id, born, birth_date,
       CAST(coalesce(year(birth_date), TRY_CAST(NULLIF(regexp_extract(t, '(^|[^0-9])([0-9]{4})([^0-9]|$)', 2), '') AS INTEGER)) AS INTEGER) AS birth_year,
       coalesce(starts_with(lower(t), 'c.'), false) AS circa,
       CASE WHEN strpos(t, ' in ') > 0 THEN trim(substr(t, strpos(t, ' in ') + 4), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) END AS place
FROM d
