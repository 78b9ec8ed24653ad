-- Reference answer for the streamed scorecards: the batch rubric scorecards.
WITH /*SCORECARDS*/
SELECT prompt_id, CAST(total AS INT) AS total, grade, readiness, waste_pct,
       CASE WHEN waste_pct BETWEEN 0 AND 10 THEN 'Efficient' WHEN waste_pct BETWEEN 11 AND 25 THEN 'Moderate'
            WHEN waste_pct BETWEEN 26 AND 50 THEN 'Significant' WHEN waste_pct >= 51 THEN 'Severe' END AS waste_band
FROM scorecards
