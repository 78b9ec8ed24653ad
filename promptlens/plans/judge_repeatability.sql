-- Reference answer: how far a judge's totals of one text lie apart, per judge model.
WITH /*PARSED*/,
t AS (SELECT judge_model, request_key, count(*) AS replies, max(total) - min(total) AS range FROM parsed
      WHERE outcome = 'ok' AND total IS NOT NULL GROUP BY ALL HAVING count(*) >= 2)
SELECT judge_model, count(*) AS texts, sum(replies)::BIGINT AS replies, avg(range) AS mean_range, max(range) AS max_range,
       avg(CASE WHEN range <= 5 THEN 1.0 ELSE 0.0 END) AS within_5
FROM t GROUP BY judge_model
