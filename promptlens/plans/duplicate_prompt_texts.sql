-- Reference answer: normal forms shared by at least two distinct prompts.
WITH /*NORMAL*/
SELECT normal_text, count(*) AS n_prompts, count(DISTINCT user_id) AS n_users, min(ts) AS first_ts, max(ts) AS last_ts,
       min(prompt_id) AS min_prompt_id
FROM normal GROUP BY normal_text HAVING count(*) >= 2
