-- Reference answer: per conversation, follow-ups and tokens after the first exchange.
WITH t AS (SELECT *, lower(regexp_replace(role, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g')) AS r FROM (SELECT DISTINCT ON (conv_id, turn) * FROM chat_turns)),
e AS (SELECT *, sum(CASE WHEN r = 'user' THEN 1 ELSE 0 END) OVER (PARTITION BY conv_id ORDER BY turn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ex,
             CASE WHEN r = 'assistant' THEN coalesce(input_tokens, 0) + coalesce(output_tokens, 0) ELSE 0 END AS tok FROM t),
c AS (SELECT conv_id, count(*) FILTER (WHERE r = 'user') AS user_turns, sum(CASE WHEN ex <= 1 THEN tok ELSE 0 END) AS first_tokens,
             sum(CASE WHEN ex > 1 THEN tok ELSE 0 END) AS later_tokens, arg_max(r, turn) AS last_role FROM e GROUP BY conv_id)
SELECT conv_id, user_turns, greatest(user_turns - 1, 0) AS followups, CAST(first_tokens AS BIGINT) AS first_tokens,
       CAST(later_tokens AS BIGINT) AS later_tokens,
       CASE WHEN first_tokens <> 0 THEN (first_tokens + later_tokens) / first_tokens END AS ratio, last_role = 'user' AS unanswered
FROM c
