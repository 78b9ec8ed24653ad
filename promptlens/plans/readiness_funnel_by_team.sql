-- Reference answer: per team and readiness value, prompts and share, zero counts kept.
WITH /*SCORECARDS*/,
s AS (SELECT coalesce(lower(regexp_replace(team, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g')), 'unknown') AS team, readiness, prompt_id FROM scorecards),
vals(readiness) AS (VALUES ('ready'), ('review'), ('revise')),
teams AS (SELECT team, count(*) AS n FROM s GROUP BY team)
SELECT t.team, v.readiness, CAST(count(s.prompt_id) AS BIGINT) AS prompts, count(s.prompt_id) / t.n AS share
FROM teams t CROSS JOIN vals v LEFT JOIN s ON s.team = t.team AND s.readiness = v.readiness
GROUP BY t.team, v.readiness, t.n
