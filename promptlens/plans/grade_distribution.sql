-- Reference answer: per team and grade, count, share and mean scores, empty grades kept.
WITH /*SCORECARDS*/,
s AS (SELECT coalesce(lower(regexp_replace(team, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g')), 'unknown') AS team, * EXCLUDE (team) FROM scorecards),
grades(grade) AS (VALUES ('S'), ('A'), ('B'), ('C'), ('D'), ('F')),
teams AS (SELECT team, count(*) AS n FROM s GROUP BY team)
SELECT t.team, g.grade, CAST(count(s.prompt_id) AS BIGINT) AS prompts, count(s.prompt_id) / t.n AS share,
       avg(s.clarity) AS mean_clarity, avg(s.context) AS mean_context, avg(s.specificity) AS mean_specificity,
       avg(s.efficiency) AS mean_efficiency, avg(s.alignment) AS mean_alignment
FROM teams t CROSS JOIN grades g LEFT JOIN s ON s.team = t.team AND s.grade = g.grade
GROUP BY t.team, g.grade, t.n
