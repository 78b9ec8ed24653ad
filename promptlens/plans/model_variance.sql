-- Reference answer: adjusted total per model family with best, worst, spread and note.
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
b AS (SELECT *, CASE WHEN claude >= gpt4o AND claude >= gemini AND claude >= llama THEN 'claude' WHEN gpt4o >= gemini AND gpt4o >= llama THEN 'gpt4o' WHEN gemini >= llama THEN 'gemini' ELSE 'llama' END AS best_family, CASE WHEN claude <= gpt4o AND claude <= gemini AND claude <= llama THEN 'claude' WHEN gpt4o <= gemini AND gpt4o <= llama THEN 'gpt4o' WHEN gemini <= llama THEN 'gemini' ELSE 'llama' END AS worst_family FROM v)
SELECT prompt_id, claude, gpt4o, gemini, llama, best_family, worst_family,
       CAST(greatest(claude, gpt4o, gemini, llama) - least(claude, gpt4o, gemini, llama) AS INT) AS spread,
       printf('Scores highest on %s (%d) and lowest on %s (%d), a spread of %d points.', best_family,
              greatest(claude, gpt4o, gemini, llama), worst_family, least(claude, gpt4o, gemini, llama), greatest(claude, gpt4o, gemini, llama) - least(claude, gpt4o, gemini, llama)) AS variance_note
FROM b
