-- Reference answer for the rubric scorecard table: one row per distinct non-blank prompt.
WITH /*SCORECARDS*/
SELECT prompt_id, CAST(clarity AS INT) AS clarity, CAST(context AS INT) AS context,
       CAST(specificity AS INT) AS specificity, CAST(efficiency AS INT) AS efficiency,
       CAST(alignment AS INT) AS alignment, CAST(total AS INT) AS total, grade, grade_label, readiness,
       CAST(prompt_tokens AS BIGINT) AS prompt_tokens, CAST(response_tokens AS BIGINT) AS response_tokens, waste_pct,
       CASE WHEN waste_pct BETWEEN 0 AND 10 THEN 'Efficient' WHEN waste_pct BETWEEN 11 AND 25 THEN 'Moderate'
            WHEN waste_pct BETWEEN 26 AND 50 THEN 'Significant' WHEN waste_pct >= 51 THEN 'Severe' END AS waste_band
FROM scorecards
