-- Reference answer: each user's 15 newest scored prompts not covered by a history clear.
WITH /*SCORECARDS*/,
c AS (SELECT user_id, max(cleared_at) AS cl FROM history_clears GROUP BY user_id),
v AS (SELECT s.* FROM scorecards s LEFT JOIN c USING (user_id) WHERE c.cl IS NULL OR s.ts > c.cl),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, prompt_id DESC) AS rank FROM v)
SELECT user_id, CAST(rank AS INT) AS rank, prompt_id, ts, epoch_us(ts) // 1000 AS epoch_ms, strftime(ts, '%I:%M %p') AS time_label,
       CASE WHEN length(text) > 65 THEN substring(text, 1, 65) || '…' ELSE text END AS preview, CAST(total AS INT) AS total, grade
FROM r WHERE rank <= 15
