-- Reference answer: judge-billed tokens per model and month from the envelopes' usage block.
WITH /*PARSED*/,
u AS (SELECT judge_model, CAST(date_trunc('month', received_at) AS DATE) AS month,
        CASE WHEN json_type(envelope, '$.usage.input_tokens') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(envelope, '$.usage.input_tokens') AS DOUBLE) END AS i,
        CASE WHEN json_type(envelope, '$.usage.output_tokens') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(envelope, '$.usage.output_tokens') AS DOUBLE) END AS o
      FROM parsed)
SELECT judge_model, month, count(*) AS replies, CAST(sum(coalesce(i, 0)) AS BIGINT) AS input_tokens, CAST(sum(coalesce(o, 0)) AS BIGINT) AS output_tokens
FROM u WHERE i IS NOT NULL OR o IS NOT NULL GROUP BY ALL
