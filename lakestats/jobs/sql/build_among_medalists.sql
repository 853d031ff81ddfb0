-- Per sport and athlete with a known build, the other medalists of the same sex and the shares of them who are shorter and lighter, equal ones counting half.
WITH valid AS (
WITH parsed AS (
  SELECT athlete_id, name, sex, born,
         CASE WHEN regexp_full_match(height, '[0-9]+([.][0-9]+)?(\r\n|\n|\r|\x{85}|\x{2028}|\x{2029})?') THEN CAST(regexp_extract(height, '^[0-9]+([.][0-9]+)?', 0) AS FLOAT) END AS height,
         CASE WHEN regexp_full_match(weight, '[0-9]+([.][0-9]+)?(\r\n|\n|\r|\x{85}|\x{2028}|\x{2029})?') THEN CAST(regexp_extract(weight, '^[0-9]+([.][0-9]+)?', 0) AS FLOAT) END AS weight,
         country, country_noc
  FROM athlete_bio)
SELECT * FROM parsed WHERE height > 0 AND weight > 0),
build AS (
  SELECT athlete_id, b.sex AS sex, b.height AS height, b.weight AS weight FROM (
    SELECT athlete_id, max(struct_pack(height := height, weight := weight, sex := sex)) AS b
    FROM valid WHERE sex IS NOT NULL GROUP BY athlete_id)),
entered AS (SELECT DISTINCT sport, athlete_id FROM athlete_event_results),
people AS (SELECT sport, athlete_id, sex, height, weight FROM entered JOIN build USING (athlete_id)),
medalists AS (
  SELECT DISTINCT sport, athlete_id, sex, height, weight
  FROM athlete_event_results JOIN build USING (athlete_id)
  WHERE CASE lower(trim(medal, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) WHEN 'gold' THEN 'Gold' WHEN 'silver' THEN 'Silver' WHEN 'bronze' THEN 'Bronze' END IS NOT NULL)
SELECT p.sport, p.athlete_id, p.sex, p.height, p.weight, count(m.athlete_id) AS medalists,
       avg(CASE WHEN m.height < p.height THEN 1.0 WHEN m.height = p.height THEN 0.5 WHEN m.athlete_id IS NOT NULL THEN 0.0 END) AS taller_than,
       avg(CASE WHEN m.weight < p.weight THEN 1.0 WHEN m.weight = p.weight THEN 0.5 WHEN m.athlete_id IS NOT NULL THEN 0.0 END) AS heavier_than
FROM people p LEFT JOIN medalists m ON m.sport = p.sport AND m.sex = p.sex AND m.athlete_id <> p.athlete_id
GROUP BY p.sport, p.athlete_id, p.sex, p.height, p.weight
