-- Reference answer: per submission day, late arrivals and exact lag percentiles.
WITH p AS (SELECT DISTINCT ON (prompt_id) *, (epoch_us(ingested_at) - epoch_us(ts)) / 1e6 AS lag FROM prompt_log)
SELECT CAST(ts AS DATE) AS day, count(*) AS prompts, count(*) FILTER (WHERE lag > 3600) AS late, max(lag) AS max_lag,
       quantile_cont(lag, 0.5) AS p50_lag, quantile_cont(lag, 0.99) AS p99_lag
FROM p GROUP BY ALL
