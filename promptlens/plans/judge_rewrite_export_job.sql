-- Reference answer: the winning scorecard's own rewrite of each prompt, beside the prompt as logged.
WITH /*PARSED*/,
won AS (SELECT * FROM parsed WHERE outcome = 'ok'
        QUALIFY row_number() OVER (PARTITION BY prompt_id ORDER BY attempt DESC, received_at DESC, reply_id DESC) = 1),
texts AS (SELECT DISTINCT ON (prompt_id) prompt_id, text FROM prompt_log)
SELECT w.prompt_id, judge_model, grade, t.text, json_extract_string(body, '$.improvedPrompt') AS improved_prompt,
       CASE WHEN json_type(body, '$.improvementRationale') = 'VARCHAR' THEN json_extract_string(body, '$.improvementRationale') END AS rationale,
       CASE WHEN json_type(body, '$.llmVarianceNote') = 'VARCHAR' THEN json_extract_string(body, '$.llmVarianceNote') END AS variance_note
FROM won w LEFT JOIN texts t USING (prompt_id)
WHERE json_type(body, '$.improvedPrompt') = 'VARCHAR' AND json_extract_string(body, '$.improvedPrompt') <> ''
