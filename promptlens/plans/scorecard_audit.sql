-- Reference answer: one row per scorecard-contract breach of successfully parsed judge replies.
WITH /*PARSED*/,
ok AS (SELECT * FROM parsed WHERE outcome = 'ok'),
v0 AS (SELECT reply_id,
         CASE WHEN json_type(body, '$.total') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(body, '$.total') AS DOUBLE) END AS t,
         CASE WHEN json_type(body, '$.grade') = 'VARCHAR' THEN json_extract_string(body, '$.grade') END AS g,
         CASE WHEN json_type(body, '$.gradeLabel') = 'VARCHAR' THEN json_extract_string(body, '$.gradeLabel') END AS gl,
         CASE WHEN json_type(body, '$.scores.clarity') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(body, '$.scores.clarity') AS DOUBLE) END AS s_clarity,
         CASE WHEN json_type(body, '$.scores.context') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(body, '$.scores.context') AS DOUBLE) END AS s_context,
         CASE WHEN json_type(body, '$.scores.specificity') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(body, '$.scores.specificity') AS DOUBLE) END AS s_specificity,
         CASE WHEN json_type(body, '$.scores.efficiency') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(body, '$.scores.efficiency') AS DOUBLE) END AS s_efficiency,
         CASE WHEN json_type(body, '$.scores.alignment') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(body, '$.scores.alignment') AS DOUBLE) END AS s_alignment
       FROM ok),
v AS (SELECT *,
        CASE WHEN t = floor(t) THEN CASE WHEN t BETWEEN 90 AND 100 THEN 'S' WHEN t BETWEEN 80 AND 89 THEN 'A' WHEN t BETWEEN 65 AND 79 THEN 'B'
             WHEN t BETWEEN 50 AND 64 THEN 'C' WHEN t BETWEEN 35 AND 49 THEN 'D' WHEN t BETWEEN 0 AND 34 THEN 'F' END END AS band,
        CASE WHEN t = floor(t) THEN CASE WHEN t BETWEEN 90 AND 100 THEN 'Elite' WHEN t BETWEEN 80 AND 89 THEN 'Strong' WHEN t BETWEEN 65 AND 79 THEN 'Adequate'
             WHEN t BETWEEN 50 AND 64 THEN 'Weak' WHEN t BETWEEN 35 AND 49 THEN 'Poor' WHEN t BETWEEN 0 AND 34 THEN 'Broken' END END AS band_label
      FROM v0)
SELECT reply_id, 'missing' AS "check", 'scores' AS field FROM ok WHERE coalesce(json_type(body, '$.scores') NOT IN ('OBJECT'), true)
UNION ALL
SELECT reply_id, 'missing' AS "check", 'total' AS field FROM ok WHERE coalesce(json_type(body, '$.total') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE'), true)
UNION ALL
SELECT reply_id, 'missing' AS "check", 'grade' AS field FROM ok WHERE coalesce(json_type(body, '$.grade') NOT IN ('VARCHAR'), true)
UNION ALL
SELECT reply_id, 'missing' AS "check", 'gradeLabel' AS field FROM ok WHERE coalesce(json_type(body, '$.gradeLabel') NOT IN ('VARCHAR'), true)
UNION ALL
SELECT reply_id, 'missing' AS "check", 'tokenEstimate' AS field FROM ok WHERE coalesce(json_type(body, '$.tokenEstimate') NOT IN ('OBJECT'), true)
UNION ALL
SELECT reply_id, 'missing' AS "check", 'dimensionFeedback' AS field FROM ok WHERE coalesce(json_type(body, '$.dimensionFeedback') NOT IN ('OBJECT'), true)
UNION ALL
SELECT reply_id, 'missing' AS "check", 'topIssues' AS field FROM ok WHERE coalesce(json_type(body, '$.topIssues') NOT IN ('ARRAY'), true)
UNION ALL
SELECT reply_id, 'missing' AS "check", 'improvedPrompt' AS field FROM ok WHERE coalesce(json_type(body, '$.improvedPrompt') NOT IN ('VARCHAR'), true)
UNION ALL
SELECT reply_id, 'missing' AS "check", 'improvementRationale' AS field FROM ok WHERE coalesce(json_type(body, '$.improvementRationale') NOT IN ('VARCHAR'), true)
UNION ALL
SELECT reply_id, 'missing' AS "check", 'llmVarianceNote' AS field FROM ok WHERE coalesce(json_type(body, '$.llmVarianceNote') NOT IN ('VARCHAR'), true)
UNION ALL
SELECT reply_id, 'range', 'clarity' FROM v WHERE s_clarity < 0 OR s_clarity > 20
UNION ALL
SELECT reply_id, 'range', 'context' FROM v WHERE s_context < 0 OR s_context > 20
UNION ALL
SELECT reply_id, 'range', 'specificity' FROM v WHERE s_specificity < 0 OR s_specificity > 20
UNION ALL
SELECT reply_id, 'range', 'efficiency' FROM v WHERE s_efficiency < 0 OR s_efficiency > 20
UNION ALL
SELECT reply_id, 'range', 'alignment' FROM v WHERE s_alignment < 0 OR s_alignment > 20
UNION ALL
SELECT reply_id, 'range', 'total' FROM v WHERE t < 0 OR t > 100
UNION ALL
SELECT reply_id, 'sum', NULL FROM v WHERE t IS NOT NULL AND s_clarity IS NOT NULL AND s_context IS NOT NULL AND s_specificity IS NOT NULL AND s_efficiency IS NOT NULL AND s_alignment IS NOT NULL AND t <> s_clarity + s_context + s_specificity + s_efficiency + s_alignment
UNION ALL
SELECT reply_id, 'grade', 'grade' FROM v WHERE t IS NOT NULL AND g IS DISTINCT FROM band
UNION ALL
SELECT reply_id, 'grade', 'gradeLabel' FROM v WHERE t IS NOT NULL AND gl IS DISTINCT FROM band_label
UNION ALL
SELECT reply_id, 'count', NULL FROM ok WHERE json_type(body, '$.topIssues') = 'ARRAY' AND json_array_length(body, '$.topIssues') <> 3
