-- Reference answer: per prompt and family, share of the window in force at the prompt's time.
WITH /*SCORECARDS*/,
f AS (SELECT s.prompt_id, m.family, arg_max(m.window_tokens, (m.valid_from, m.price_id)) AS window_tokens,
             any_value(s.prompt_tokens) AS pt, any_value(s.response_tokens) AS rt
      FROM scorecards s JOIN model_prices m ON m.valid_from <= s.ts AND (m.valid_to IS NULL OR s.ts < m.valid_to)
      GROUP BY s.prompt_id, m.family)
SELECT prompt_id, family, window_tokens, (pt + rt) / window_tokens AS used,
       CASE WHEN pt + rt > window_tokens THEN 'overflow' WHEN pt * 4 >= window_tokens THEN 'tight' ELSE 'ok' END AS fit
FROM f
