-- Reference answer: sessions of each user's prompts split by more than 30 idle minutes.
WITH p AS (SELECT DISTINCT ON (prompt_id) * FROM prompt_log),
g AS (SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY user_id ORDER BY ts, prompt_id) IS NULL
                       OR epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY user_id ORDER BY ts, prompt_id)) > 1800000000 THEN 1 ELSE 0 END AS nw FROM p),
s AS (SELECT *, sum(nw) OVER (PARTITION BY user_id ORDER BY ts, prompt_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no FROM g)
SELECT user_id, CAST(session_no AS INT) AS session_no, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS prompts,
       count(*) FILTER (WHERE text IS NULL OR NOT regexp_matches(text, '[^\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]')) AS blank_prompts
FROM s GROUP BY ALL
