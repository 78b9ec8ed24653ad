-- Reference answer: the cheapest family on which a prompt is no less ready than on its own.
WITH /*SCORECARDS*/,
pw AS (SELECT s.prompt_id, m.family, arg_max(m.window_tokens, (m.valid_from, m.price_id)) AS w
       FROM scorecards s JOIN model_prices m ON m.valid_from <= s.ts AND (m.valid_to IS NULL OR s.ts < m.valid_to)
       GROUP BY s.prompt_id, m.family),
ww AS (SELECT prompt_id,
       max(CASE WHEN family = 'claude' THEN w END) AS w_claude,
       max(CASE WHEN family = 'gpt4o' THEN w END) AS w_gpt4o,
       max(CASE WHEN family = 'gemini' THEN w END) AS w_gemini,
       max(CASE WHEN family = 'llama' THEN w END) AS w_llama
       FROM pw GROUP BY prompt_id),
f AS (SELECT s.*,
       CASE WHEN w_claude IS NULL THEN NULL WHEN prompt_tokens + response_tokens > w_claude THEN 'overflow' WHEN prompt_tokens * 4 >= w_claude THEN 'tight' ELSE 'ok' END AS fit_claude,
       CASE WHEN w_gpt4o IS NULL THEN NULL WHEN prompt_tokens + response_tokens > w_gpt4o THEN 'overflow' WHEN prompt_tokens * 4 >= w_gpt4o THEN 'tight' ELSE 'ok' END AS fit_gpt4o,
       CASE WHEN w_gemini IS NULL THEN NULL WHEN prompt_tokens + response_tokens > w_gemini THEN 'overflow' WHEN prompt_tokens * 4 >= w_gemini THEN 'tight' ELSE 'ok' END AS fit_gemini,
       CASE WHEN w_llama IS NULL THEN NULL WHEN prompt_tokens + response_tokens > w_llama THEN 'overflow' WHEN prompt_tokens * 4 >= w_llama THEN 'tight' ELSE 'ok' END AS fit_llama
      FROM scorecards s LEFT JOIN ww USING (prompt_id)),
v AS (SELECT prompt_id,
       CAST(least(100, greatest(0, total + CASE WHEN fit_claude IN ('tight', 'overflow') THEN -7 ELSE 0 END)) AS INT) AS claude,
       CAST(least(100, greatest(0, total + CASE WHEN fit_gpt4o IN ('tight', 'overflow') THEN -7 ELSE 0 END + CASE WHEN xml_tag = 1 THEN -2 ELSE 0 END + CASE WHEN persona = 1 THEN 2 ELSE 0 END + CASE WHEN steps = 1 THEN -1 ELSE 0 END)) AS INT) AS gpt4o,
       CAST(least(100, greatest(0, total + CASE WHEN fit_gemini IN ('tight', 'overflow') THEN -7 ELSE 0 END + CASE WHEN xml_tag = 1 THEN -3 ELSE 0 END + CASE WHEN steps = 1 THEN -2 ELSE 0 END + CASE WHEN fmt = 1 THEN -2 ELSE 0 END)) AS INT) AS gemini,
       CAST(least(100, greatest(0, total + CASE WHEN fit_llama IN ('tight', 'overflow') THEN -7 ELSE 0 END + CASE WHEN xml_tag = 1 THEN -8 ELSE 0 END + CASE WHEN steps = 1 THEN -3 ELSE 0 END + CASE WHEN fmt = 1 THEN -8 ELSE 0 END)) AS INT) AS llama
      FROM f),
prices AS (
  SELECT s.prompt_id, m.family, arg_max(m, (m.valid_from, m.price_id)) AS m
  FROM scorecards s JOIN model_prices m ON m.valid_from <= s.ts AND (m.valid_to IS NULL OR s.ts < m.valid_to) GROUP BY ALL
), totals AS (
  SELECT prompt_id, unnest(['claude', 'gpt4o', 'gemini', 'llama']) AS family, unnest([1, 2, 3, 4]) AS place,
         unnest([claude, gpt4o, gemini, llama]) AS total FROM v
), offers AS (
  SELECT s.prompt_id, s.target_family, t.family, place, CASE WHEN t.total >= 85 THEN 0 WHEN t.total >= 65 THEN 1 ELSE 2 END AS step,
         s.prompt_tokens + s.response_tokens > p.m.window_tokens AS overflow,
         CAST((CAST(s.prompt_tokens AS DECIMAL(12, 0)) * p.m.input_per_million
               + CAST(s.response_tokens AS DECIMAL(12, 0)) * p.m.output_per_million) * 0.000001 AS DECIMAL(30, 10)) AS usd
  FROM scorecards s JOIN totals t USING (prompt_id) LEFT JOIN prices p ON p.prompt_id = s.prompt_id AND p.family = t.family
  WHERE s.target_family IN ('claude', 'gpt4o', 'gemini', 'llama')
), own AS (SELECT * FROM offers WHERE family = target_family),
best AS (
  SELECT o.prompt_id, o.family, o.usd FROM offers o JOIN own USING (prompt_id)
  WHERE o.usd IS NOT NULL AND NOT o.overflow AND o.step <= own.step
  QUALIFY row_number() OVER (PARTITION BY o.prompt_id ORDER BY o.usd, o.family <> o.target_family, o.place) = 1
)
SELECT own.prompt_id, own.target_family, own.usd AS current_usd, best.family AS best_family, best.usd AS best_usd,
       own.usd - best.usd AS saved_usd
FROM own LEFT JOIN best USING (prompt_id)
