-- Reference answer: per library key and month, usage in the prompt log and whether the key lives.
WITH /*EVENTS*/,
live AS (SELECT DISTINCT prompt_key FROM events WHERE rn_desc = 1 AND op <> 'delete'),
p AS (SELECT DISTINCT ON (prompt_id) * FROM prompt_log WHERE prompt_key IS NOT NULL)
SELECT p.prompt_key, CAST(date_trunc('month', ts) AS DATE) AS month, count(*) AS prompts, count(DISTINCT user_id) AS users,
       bool_or(live.prompt_key IS NOT NULL) AS live
FROM p LEFT JOIN live USING (prompt_key) GROUP BY ALL
