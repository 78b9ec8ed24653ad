-- Reference answer: monthly spend and wasted spend by team and user with rollup subtotals.
WITH /*SCORECARDS*/,
p AS (SELECT s.prompt_id, any_value(s.user_id) AS user_id,
             coalesce(lower(regexp_replace(any_value(s.team), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g')), 'unknown') AS team,
             CAST(date_trunc('month', any_value(s.ts)) AS DATE) AS month,
             arg_max({'ip': m.input_per_million, 'op': m.output_per_million}, (m.valid_from, m.price_id)) AS pr,
             any_value(s.prompt_tokens) AS pt, any_value(s.response_tokens) AS rt, any_value(s.waste_pct) AS w
      FROM scorecards s JOIN model_prices m ON m.family = s.target_family AND m.valid_from <= s.ts AND (m.valid_to IS NULL OR s.ts < m.valid_to)
      GROUP BY s.prompt_id),
q AS (SELECT *, CAST(pt AS DECIMAL(12, 0)) * pr.ip + CAST(rt AS DECIMAL(12, 0)) * pr.op AS su FROM p)
SELECT month, team, user_id,
       CASE grouping(month, team, user_id) WHEN 0 THEN 'user' WHEN 1 THEN 'team' WHEN 3 THEN 'month' ELSE 'total' END AS level,
       count(*) AS prompts, CAST(CAST(sum(su) AS DECIMAL(28, 4)) * 0.000001 AS DECIMAL(24, 8)) AS spend_usd, CAST(CAST(sum(su * w) AS DECIMAL(28, 4)) * 0.00000001 AS DECIMAL(24, 8)) AS wasted_usd
FROM q GROUP BY ROLLUP (month, team, user_id)
