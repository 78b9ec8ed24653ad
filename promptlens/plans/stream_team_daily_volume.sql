-- Reference answer: per day and team, distinct prompts, users and reported tokens over the whole log.
WITH p AS (SELECT DISTINCT ON (prompt_id) * FROM prompt_log)
SELECT CAST(ts AS DATE) AS day, coalesce(lower(regexp_replace(team, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g')), 'unknown') AS team,
       count(*) AS prompts, count(DISTINCT user_id) AS users, sum(input_tokens) AS reported_tokens
FROM p GROUP BY ALL
