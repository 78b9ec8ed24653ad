-- Reference answer: agreement between winning judge totals and rubric totals, per judge model.
WITH /*PARSED*/, /*SCORECARDS*/,
w AS (SELECT * FROM parsed WHERE outcome = 'ok' AND total IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY prompt_id ORDER BY attempt DESC, received_at DESC, reply_id DESC) = 1),
b AS (SELECT w.judge_model, w.total AS jt, s.total AS rt, w.grade AS _g,
        CASE WHEN w.total BETWEEN 90 AND 100 THEN 'S' WHEN w.total BETWEEN 80 AND 89 THEN 'A' WHEN w.total BETWEEN 65 AND 79 THEN 'B'
             WHEN w.total BETWEEN 50 AND 64 THEN 'C' WHEN w.total BETWEEN 35 AND 49 THEN 'D' WHEN w.total BETWEEN 0 AND 34 THEN 'F' END AS gj,
        s.grade AS gr
      FROM w JOIN scorecards s ON s.prompt_id = w.prompt_id)
SELECT judge_model, count(*) AS prompts, avg(abs(jt - rt)) AS mean_abs_diff, avg(jt - rt) AS mean_diff, corr(jt, rt) AS correlation,
       avg(CASE WHEN gj IS NOT DISTINCT FROM gr THEN 1.0 ELSE 0.0 END) AS same_grade
FROM b GROUP BY judge_model
