-- Reference answer for the de-duplicated prompt stream: one row per distinct prompt id.
SELECT DISTINCT prompt_id, user_id, ts, ingested_at, text FROM prompt_log
