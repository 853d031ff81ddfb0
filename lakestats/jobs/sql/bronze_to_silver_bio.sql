-- Silver biographies: disallowed characters deleted from every text column, identical rows kept once.
SELECT DISTINCT athlete_id, regexp_replace(name, '[^a-zA-Z0-9,.\\"''\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS name, regexp_replace(sex, '[^a-zA-Z0-9,.\\"''\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS sex, regexp_replace(born, '[^a-zA-Z0-9,.\\"''\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS born, regexp_replace(height, '[^a-zA-Z0-9,.\\"''\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS height, regexp_replace(weight, '[^a-zA-Z0-9,.\\"''\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS weight, regexp_replace(country, '[^a-zA-Z0-9,.\\"''\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS country, regexp_replace(country_noc, '[^a-zA-Z0-9,.\\"''\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS country_noc, regexp_replace(description, '[^a-zA-Z0-9,.\\"''\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS description, regexp_replace(special_notes, '[^a-zA-Z0-9,.\\"''\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS special_notes FROM athlete_bio
