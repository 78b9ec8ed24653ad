-- Reference answer: every distinct non-blank prompt, with its scores and the month in which it arrived.
WITH /*SCORECARDS*/
SELECT prompt_id, user_id, ts, CAST(date_trunc('month', ingested_at) AS DATE) AS loaded_month, text, CAST(total AS INT) AS total, grade
FROM scorecards
