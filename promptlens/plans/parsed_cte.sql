-- Every stored judge reply with its outcome and typed scorecard values, in DuckDB SQL.
parsed AS (
  WITH env AS (
    SELECT *, CASE WHEN reply IS NOT NULL AND json_valid(reply) THEN reply END AS envelope FROM judge_replies
  ), txt AS (
    SELECT *, CASE WHEN json_type(envelope, '$.content[0].text') = 'VARCHAR'
                   THEN json_extract_string(envelope, '$.content[0].text') END AS raw_text
    FROM env
  ), bod AS (
    SELECT *, regexp_replace(regexp_replace(raw_text, '```json|```', '', 'g'), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS body FROM txt
  ), cls AS (
    SELECT *, CASE WHEN reply IS NULL THEN 'transport'
                   WHEN envelope IS NULL THEN 'bad_envelope'
                   WHEN raw_text IS NULL THEN 'no_text'
                   WHEN NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'bad_json'
                   ELSE 'ok' END AS outcome
    FROM bod
  )
  SELECT *,
    CASE WHEN outcome = 'ok' AND json_type(body, '$.total') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(trunc(CAST(json_extract(body, '$.total') AS DOUBLE)) AS INT) END AS total,
    CASE WHEN outcome = 'ok' AND json_type(body, '$.grade') = 'VARCHAR' THEN json_extract_string(body, '$.grade') END AS grade,
    CASE WHEN outcome = 'ok' AND json_type(body, '$.gradeLabel') = 'VARCHAR' THEN json_extract_string(body, '$.gradeLabel') END AS grade_label,
    CASE WHEN outcome = 'ok' AND json_type(body, '$.scores.clarity') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(trunc(CAST(json_extract(body, '$.scores.clarity') AS DOUBLE)) AS INT) END AS clarity,
    CASE WHEN outcome = 'ok' AND json_type(body, '$.scores.context') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(trunc(CAST(json_extract(body, '$.scores.context') AS DOUBLE)) AS INT) END AS context,
    CASE WHEN outcome = 'ok' AND json_type(body, '$.scores.specificity') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(trunc(CAST(json_extract(body, '$.scores.specificity') AS DOUBLE)) AS INT) END AS specificity,
    CASE WHEN outcome = 'ok' AND json_type(body, '$.scores.efficiency') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(trunc(CAST(json_extract(body, '$.scores.efficiency') AS DOUBLE)) AS INT) END AS efficiency,
    CASE WHEN outcome = 'ok' AND json_type(body, '$.scores.alignment') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(trunc(CAST(json_extract(body, '$.scores.alignment') AS DOUBLE)) AS INT) END AS alignment,
    CASE WHEN outcome = 'ok' AND json_type(body, '$.topIssues') = 'ARRAY' THEN CAST(json_array_length(body, '$.topIssues') AS INT) END AS n_issues,
    CASE WHEN outcome = 'ok' AND json_type(body, '$.tokenEstimate.inefficiencyWaste') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(trunc(CAST(json_extract(body, '$.tokenEstimate.inefficiencyWaste') AS DOUBLE)) AS INT) END AS waste_pct,
    CASE WHEN outcome = 'ok' AND json_type(body, '$.tokenEstimate.currentPromptTokens') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(trunc(CAST(json_extract(body, '$.tokenEstimate.currentPromptTokens') AS DOUBLE)) AS BIGINT) END AS prompt_tokens,
    CASE WHEN outcome = 'ok' AND json_type(body, '$.tokenEstimate.estimatedResponseTokens') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(trunc(CAST(json_extract(body, '$.tokenEstimate.estimatedResponseTokens') AS DOUBLE)) AS BIGINT) END AS response_tokens
  FROM cls
)
