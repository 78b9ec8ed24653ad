-- Reference answer: per team, prompts by target family and source with the team share.
WITH p AS (SELECT DISTINCT ON (prompt_id) * FROM prompt_log),
c AS (SELECT coalesce(lower(regexp_replace(team, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g')), 'unknown') AS team,
             coalesce(target_family, 'unknown') AS target_family, source, count(*) AS prompts FROM p GROUP BY ALL)
SELECT team, target_family, source, prompts, prompts / sum(prompts) OVER (PARTITION BY team) AS share FROM c
