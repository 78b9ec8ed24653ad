-- Reference answer for the live history: each user's 15 newest non-blank prompts not covered by a clear.
WITH p AS (SELECT DISTINCT ON (prompt_id) * FROM prompt_log
           WHERE text IS NOT NULL AND regexp_matches(text, '[^\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]')),
c AS (SELECT user_id, max(cleared_at) AS cl FROM history_clears GROUP BY user_id),
v AS (SELECT p.* FROM p LEFT JOIN c USING (user_id) WHERE c.cl IS NULL OR p.ts > c.cl),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, prompt_id DESC) AS rank FROM v)
SELECT user_id, CAST(rank AS INT) AS rank, prompt_id, ts,
       CASE WHEN length(text) > 65 THEN substring(text, 1, 65) || '…' ELSE text END AS preview
FROM r WHERE rank <= 15
