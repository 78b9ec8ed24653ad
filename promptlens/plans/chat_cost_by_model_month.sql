-- Reference answer: chat spend per model and month, each assistant turn priced when it happened.
WITH t AS (SELECT * FROM (SELECT DISTINCT ON (conv_id, turn) * FROM chat_turns)
           WHERE lower(regexp_replace(role, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g')) = 'assistant'),
p AS (SELECT t.conv_id, t.turn, any_value(t.model) AS model, any_value(t.ts) AS ts,
             any_value(coalesce(t.input_tokens, 0)) AS i, any_value(coalesce(t.output_tokens, 0)) AS o,
             arg_max({'pid': m.price_id, 'ip': m.input_per_million, 'op': m.output_per_million}, (m.valid_from, m.price_id)) AS pr
      FROM t LEFT JOIN model_prices m ON m.model = t.model AND m.valid_from <= t.ts AND (m.valid_to IS NULL OR t.ts < m.valid_to)
      GROUP BY t.conv_id, t.turn)
SELECT model, CAST(date_trunc('month', ts) AS DATE) AS month, count(*) AS turns, count(*) FILTER (WHERE pr.pid IS NULL) AS unpriced_turns,
       sum(i) AS input_tokens, sum(o) AS output_tokens,
       CAST(CAST(coalesce(sum(CAST(i AS DECIMAL(12, 0)) * pr.ip + CAST(o AS DECIMAL(12, 0)) * pr.op), 0) AS DECIMAL(28, 4)) * 0.000001 AS DECIMAL(30, 10)) AS cost_usd
FROM p GROUP BY ALL
