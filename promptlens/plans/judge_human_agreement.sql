-- Reference answer: agreement of judge totals with mean human ratings, per judge model.
WITH /*PARSED*/,
w AS (SELECT * FROM parsed WHERE outcome = 'ok'
      QUALIFY row_number() OVER (PARTITION BY prompt_id ORDER BY attempt DESC, received_at DESC, reply_id DESC) = 1),
h AS (SELECT prompt_id, avg(overall) AS human FROM human_ratings WHERE overall IS NOT NULL GROUP BY prompt_id),
b AS (SELECT w.judge_model, w.total, h.human,
        CASE WHEN total >= 90 THEN 'S' WHEN total >= 80 THEN 'A' WHEN total >= 65 THEN 'B' WHEN total >= 50 THEN 'C' WHEN total >= 35 THEN 'D' ELSE 'F' END AS gj,
        CASE WHEN human >= 90 THEN 'S' WHEN human >= 80 THEN 'A' WHEN human >= 65 THEN 'B' WHEN human >= 50 THEN 'C' WHEN human >= 35 THEN 'D' ELSE 'F' END AS gh
      FROM w JOIN h USING (prompt_id) WHERE w.total IS NOT NULL)
SELECT judge_model, count(*) AS prompts, avg(abs(total - human)) AS mean_abs_diff, avg(total - human) AS mean_diff,
       avg(CASE WHEN gj = gh THEN 1.0 ELSE 0.0 END) AS same_grade
FROM b GROUP BY judge_model
