-- Reference answer: distinct prompts ingested 24 hours or more after their submission day ended.
WITH p AS (SELECT DISTINCT prompt_id, ts, ingested_at FROM prompt_log),
e AS (SELECT *, CAST(CAST(ts AS DATE) + INTERVAL 1 DAY AS TIMESTAMPTZ) AS day_end FROM p)
SELECT prompt_id, ts, ingested_at, (epoch_us(ingested_at) - epoch_us(day_end)) / 3.6e9 AS hours_late
FROM e WHERE ingested_at >= day_end + INTERVAL 24 HOUR
