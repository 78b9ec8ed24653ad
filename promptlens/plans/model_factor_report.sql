-- Reference answer: the five model factors of each prompt on its target family.
WITH /*SCORECARDS*/,
s AS (SELECT * FROM scorecards WHERE target_family IS NOT NULL)
SELECT prompt_id, target_family, 'Context Window' AS factor, coalesce(CASE WHEN (CASE WHEN target_family = 'claude' THEN 200000 WHEN target_family = 'gpt4o' THEN 128000 WHEN target_family = 'gemini' THEN 1000000 WHEN target_family = 'llama' THEN 8000 END) IS NULL THEN NULL WHEN prompt_tokens + response_tokens > (CASE WHEN target_family = 'claude' THEN 200000 WHEN target_family = 'gpt4o' THEN 128000 WHEN target_family = 'gemini' THEN 1000000 WHEN target_family = 'llama' THEN 8000 END) THEN true WHEN prompt_tokens * 4 >= (CASE WHEN target_family = 'claude' THEN 200000 WHEN target_family = 'gpt4o' THEN 128000 WHEN target_family = 'gemini' THEN 1000000 WHEN target_family = 'llama' THEN 8000 END) THEN true ELSE false END, false) AS triggered,
       CAST(CASE WHEN coalesce(CASE WHEN (CASE WHEN target_family = 'claude' THEN 200000 WHEN target_family = 'gpt4o' THEN 128000 WHEN target_family = 'gemini' THEN 1000000 WHEN target_family = 'llama' THEN 8000 END) IS NULL THEN NULL WHEN prompt_tokens + response_tokens > (CASE WHEN target_family = 'claude' THEN 200000 WHEN target_family = 'gpt4o' THEN 128000 WHEN target_family = 'gemini' THEN 1000000 WHEN target_family = 'llama' THEN 8000 END) THEN true WHEN prompt_tokens * 4 >= (CASE WHEN target_family = 'claude' THEN 200000 WHEN target_family = 'gpt4o' THEN 128000 WHEN target_family = 'gemini' THEN 1000000 WHEN target_family = 'llama' THEN 8000 END) THEN true ELSE false END, false) THEN CASE WHEN target_family = 'claude' THEN -7 WHEN target_family = 'gpt4o' THEN -7 WHEN target_family = 'gemini' THEN -7 WHEN target_family = 'llama' THEN -7 END ELSE 0 END AS INT) AS adjustment, CASE WHEN target_family = 'claude' THEN 'Loses 7 points from a quarter of 200,000 tokens on' WHEN target_family = 'gpt4o' THEN 'Loses 7 points from a quarter of 128,000 tokens on' WHEN target_family = 'gemini' THEN 'Loses 7 points from a quarter of 1,000,000 tokens on' WHEN target_family = 'llama' THEN 'Loses 7 points from a quarter of 8,000 tokens on' END AS note FROM s
UNION ALL
SELECT prompt_id, target_family, 'Instruction Style' AS factor, xml_tag = 1 AS triggered,
       CAST(CASE WHEN xml_tag = 1 THEN CASE WHEN target_family = 'claude' THEN 0 WHEN target_family = 'gpt4o' THEN -2 WHEN target_family = 'gemini' THEN -3 WHEN target_family = 'llama' THEN -8 END ELSE 0 END AS INT) AS adjustment, CASE WHEN target_family = 'claude' THEN 'Tagged sections cost nothing' WHEN target_family = 'gpt4o' THEN 'Tagged sections cost 2 points' WHEN target_family = 'gemini' THEN 'Tagged sections cost 3 points' WHEN target_family = 'llama' THEN 'Tagged sections cost 8 points' END AS note FROM s
UNION ALL
SELECT prompt_id, target_family, 'Role Prompting' AS factor, persona = 1 AS triggered,
       CAST(CASE WHEN persona = 1 THEN CASE WHEN target_family = 'claude' THEN 0 WHEN target_family = 'gpt4o' THEN 2 WHEN target_family = 'gemini' THEN 0 WHEN target_family = 'llama' THEN 0 END ELSE 0 END AS INT) AS adjustment, CASE WHEN target_family = 'claude' THEN 'A given role changes nothing' WHEN target_family = 'gpt4o' THEN 'A given role adds 2 points' WHEN target_family = 'gemini' THEN 'A given role is not counted' WHEN target_family = 'llama' THEN 'A given role leaves the total as it is' END AS note FROM s
UNION ALL
SELECT prompt_id, target_family, 'Chain of Thought' AS factor, steps = 1 AS triggered,
       CAST(CASE WHEN steps = 1 THEN CASE WHEN target_family = 'claude' THEN 0 WHEN target_family = 'gpt4o' THEN -1 WHEN target_family = 'gemini' THEN -2 WHEN target_family = 'llama' THEN -3 END ELSE 0 END AS INT) AS adjustment, CASE WHEN target_family = 'claude' THEN 'Numbered steps cost nothing' WHEN target_family = 'gpt4o' THEN 'Numbered steps cost 1 point' WHEN target_family = 'gemini' THEN 'Numbered steps cost 2 points' WHEN target_family = 'llama' THEN 'Numbered steps cost 3 points' END AS note FROM s
UNION ALL
SELECT prompt_id, target_family, 'Output Format' AS factor, fmt = 1 AS triggered,
       CAST(CASE WHEN fmt = 1 THEN CASE WHEN target_family = 'claude' THEN 0 WHEN target_family = 'gpt4o' THEN 0 WHEN target_family = 'gemini' THEN -2 WHEN target_family = 'llama' THEN -8 END ELSE 0 END AS INT) AS adjustment, CASE WHEN target_family = 'claude' THEN 'A fixed output format is free' WHEN target_family = 'gpt4o' THEN 'A fixed output format costs nothing' WHEN target_family = 'gemini' THEN 'A fixed output format costs 2 points' WHEN target_family = 'llama' THEN 'A fixed output format costs 8 points' END AS note FROM s
