-- Reference answer: the 20 most frequent normal forms.
WITH /*NORMAL*/,
g AS (SELECT normal_text, count(*) AS n_prompts, count(DISTINCT user_id) AS n_users FROM normal GROUP BY normal_text)
SELECT CAST(row_number() OVER (ORDER BY n_prompts DESC, normal_text COLLATE "binary" ASC) AS INT) AS rank, normal_text, n_prompts, n_users
FROM g ORDER BY n_prompts DESC, normal_text ASC LIMIT 20
