-- Reference answer: one scorecard per distinct text; the rubric version is the caller's.
WITH /*SCORECARDS*/
SELECT DISTINCT sha256(text) AS text_key, CAST(clarity AS INT) AS clarity, CAST(context AS INT) AS context,
       CAST(specificity AS INT) AS specificity, CAST(efficiency AS INT) AS efficiency, CAST(alignment AS INT) AS alignment,
       CAST(total AS INT) AS total, grade, prompt_tokens, CAST(response_tokens AS BIGINT) AS response_tokens, waste_pct
FROM scorecards
