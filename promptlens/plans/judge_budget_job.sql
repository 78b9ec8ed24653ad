-- Reference answer: texts that judge-large-2026-01 has not scored, most used first, and which 25 dollars pay for.
WITH /*SCORECARDS*/, /*PARSED*/,
texts AS (
  SELECT min(prompt_id) AS prompt_id, count(*) AS prompts, any_value(prompt_tokens) AS tokens
  FROM scorecards GROUP BY text
  HAVING NOT bool_or(prompt_id IN (SELECT prompt_id FROM parsed WHERE outcome = 'ok' AND judge_model = 'judge-large-2026-01'))
), price AS (
  SELECT * FROM judge_prices WHERE judge_model = 'judge-large-2026-01' AND valid_from <= TIMESTAMPTZ '2026-07-01 00:00:00+00'
    AND (valid_to IS NULL OR valid_to > TIMESTAMPTZ '2026-07-01 00:00:00+00')
  ORDER BY valid_from DESC, price_id DESC LIMIT 1
), costs AS (
  SELECT t.*, CAST((CAST(tokens AS DECIMAL(12, 0)) * input_per_million + 1000 * output_per_million) * 0.000001 AS DECIMAL(30, 10)) AS cost_usd
  FROM texts t LEFT JOIN price ON true
), running AS (
  SELECT *, row_number() OVER (ORDER BY prompts DESC, prompt_id) AS position,
         CAST(sum(cost_usd) OVER (ORDER BY prompts DESC, prompt_id ROWS UNBOUNDED PRECEDING) AS DECIMAL(30, 10)) AS running_usd
  FROM costs
)
SELECT prompt_id, prompts, cost_usd, position, running_usd, coalesce(running_usd <= 25, false) AS send FROM running
