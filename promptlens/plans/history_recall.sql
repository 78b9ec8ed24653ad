-- Reference answer: stored entries (not cleared) of the prompts sent to the judge.
WITH /*SCORECARDS*/,
c AS (SELECT user_id, max(cleared_at) AS cl FROM history_clears GROUP BY user_id),
v AS (SELECT s.* FROM scorecards s LEFT JOIN c USING (user_id) WHERE c.cl IS NULL OR s.ts > c.cl)
SELECT prompt_id, user_id, ts, text, CAST(total AS INT) AS total, grade FROM v
WHERE prompt_id IN (SELECT prompt_id FROM judge_replies)
