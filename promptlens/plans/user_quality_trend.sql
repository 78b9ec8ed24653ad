-- Reference answer: per user and month, prompts, mean total and change from the previous active month.
WITH /*SCORECARDS*/,
m AS (SELECT user_id, CAST(date_trunc('month', ts) AS DATE) AS month, count(*) AS prompts, avg(total) AS mean_total
      FROM scorecards GROUP BY ALL)
SELECT user_id, month, CAST(prompts AS BIGINT) AS prompts, mean_total,
       lag(mean_total) OVER (PARTITION BY user_id ORDER BY month) AS prev_mean,
       mean_total - lag(mean_total) OVER (PARTITION BY user_id ORDER BY month) AS change
FROM m
