-- Batch (gold) and stream averages per sport, medal, sex and country side by side, with stream minus batch and where each group appears.
WITH sb AS (SELECT DISTINCT athlete_id, regexp_replace(name, '[^a-zA-Z0-9,.\\"''\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS name, regexp_replace(sex, '[^a-zA-Z0-9,.\\"''\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS sex, regexp_replace(born, '[^a-zA-Z0-9,.\\"''\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS born, regexp_replace(height, '[^a-zA-Z0-9,.\\"''\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS height, regexp_replace(weight, '[^a-zA-Z0-9,.\\"''\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS weight, regexp_replace(country, '[^a-zA-Z0-9,.\\"''\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS country, regexp_replace(country_noc, '[^a-zA-Z0-9,.\\"''\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS country_noc, regexp_replace(description, '[^a-zA-Z0-9,.\\"''\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS description, regexp_replace(special_notes, '[^a-zA-Z0-9,.\\"''\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS special_notes FROM athlete_bio),
sr AS (SELECT DISTINCT regexp_replace(edition, '[^a-zA-Z0-9,.\\"''\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS edition, edition_id, regexp_replace(country_noc, '[^a-zA-Z0-9,.\\"''\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS country_noc, regexp_replace(sport, '[^a-zA-Z0-9,.\\"''\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS sport, regexp_replace(event, '[^a-zA-Z0-9,.\\"''\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS event, result_id, regexp_replace(athlete, '[^a-zA-Z0-9,.\\"''\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS athlete, athlete_id, regexp_replace(pos, '[^a-zA-Z0-9,.\\"''\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS pos, regexp_replace(medal, '[^a-zA-Z0-9,.\\"''\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS medal, is_team_sport FROM athlete_event_results),
b AS (SELECT athlete_id, sex, TRY_CAST(NULLIF(regexp_extract(height, '[0-9]+[.]?[0-9]*', 0), '') AS FLOAT) AS h, TRY_CAST(NULLIF(regexp_extract(weight, '[0-9]+[.]?[0-9]*', 0), '') AS FLOAT) AS w FROM sb),
pairs AS (SELECT sr.sport, sr.medal, b.sex, sr.country_noc, b.h, b.w
          FROM sr JOIN b ON sr.athlete_id = b.athlete_id),
complete AS (SELECT * FROM pairs
             WHERE w IS NOT NULL AND h IS NOT NULL AND sport IS NOT NULL AND medal IS NOT NULL
               AND sex IS NOT NULL AND country_noc IS NOT NULL),
gold AS (SELECT sport, medal, sex, country_noc, avg(w) AS avg_weight, avg(h) AS avg_height
         FROM complete GROUP BY sport, medal, sex, country_noc),
vb AS (SELECT athlete_id, sex, CASE WHEN regexp_full_match(height, '[0-9]+([.][0-9]+)?(\r\n|\n|\r|\x{85}|\x{2028}|\x{2029})?') THEN CAST(regexp_extract(height, '^[0-9]+([.][0-9]+)?', 0) AS FLOAT) END AS h, CASE WHEN regexp_full_match(weight, '[0-9]+([.][0-9]+)?(\r\n|\n|\r|\x{85}|\x{2028}|\x{2029})?') THEN CAST(regexp_extract(weight, '^[0-9]+([.][0-9]+)?', 0) AS FLOAT) END AS w FROM athlete_bio),
valid AS (SELECT * FROM vb WHERE h > 0 AND w > 0),
spairs AS (SELECT r.sport, CASE WHEN r.medal IS NULL OR r.medal IN ('nan', '') THEN 'No Medal' ELSE r.medal END AS medal, valid.sex, r.country_noc, valid.h, valid.w
          FROM athlete_event_results r JOIN valid ON r.athlete_id = valid.athlete_id),
batch AS (SELECT *, true AS in_b FROM gold),
stream AS (SELECT *, true AS in_s FROM (SELECT sport, medal, sex, country_noc, avg(h) AS avg_height, avg(w) AS avg_weight
FROM spairs GROUP BY sport, medal, sex, country_noc) t)
SELECT CASE WHEN b.in_b THEN b.sport ELSE s.sport END AS sport,
       CASE WHEN b.in_b THEN b.medal ELSE s.medal END AS medal,
       CASE WHEN b.in_b THEN b.sex ELSE s.sex END AS sex,
       CASE WHEN b.in_b THEN b.country_noc ELSE s.country_noc END AS country_noc,
       b.avg_height AS batch_avg_height, s.avg_height AS stream_avg_height, s.avg_height - b.avg_height AS height_diff,
       b.avg_weight AS batch_avg_weight, s.avg_weight AS stream_avg_weight, s.avg_weight - b.avg_weight AS weight_diff,
       CASE WHEN b.in_b AND s.in_s THEN 'both' WHEN b.in_b THEN 'batch_only' ELSE 'stream_only' END AS presence
FROM batch b FULL OUTER JOIN stream s ON b.sport IS NOT DISTINCT FROM s.sport AND b.medal IS NOT DISTINCT FROM s.medal AND b.sex IS NOT DISTINCT FROM s.sex AND b.country_noc IS NOT DISTINCT FROM s.country_noc
