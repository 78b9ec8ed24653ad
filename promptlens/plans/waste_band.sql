-- Reference answer: severity band of each judge-reported waste percentage.
WITH /*PARSED*/
SELECT reply_id, waste_pct,
       CASE WHEN waste_pct BETWEEN 0 AND 10 THEN 'Efficient' WHEN waste_pct BETWEEN 11 AND 25 THEN 'Moderate'
            WHEN waste_pct BETWEEN 26 AND 50 THEN 'Significant' WHEN waste_pct >= 51 THEN 'Severe' END AS waste_band
FROM parsed WHERE outcome = 'ok'
