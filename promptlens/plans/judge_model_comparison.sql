-- Reference answer: per judge model and sent grade, prompts and mean total of the winning scorecards.
WITH /*PARSED*/,
w AS (SELECT * FROM parsed WHERE outcome = 'ok'
      QUALIFY row_number() OVER (PARTITION BY prompt_id ORDER BY attempt DESC, received_at DESC, reply_id DESC) = 1)
SELECT judge_model, coalesce(grade, 'none') AS grade, count(*) AS prompts, avg(total) AS mean_total FROM w GROUP BY ALL
