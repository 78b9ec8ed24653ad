-- Reference answer: keys used on a family without an approved variant in the current library.
WITH /*EVENTS*/,
lib AS (SELECT * FROM events WHERE rn_desc = 1 AND op <> 'delete'),
used AS (SELECT prompt_key, target_family, count(*) AS prompts, count(DISTINCT user_id) AS users, max(ts) AS last_ts
         FROM (SELECT DISTINCT ON (prompt_id) * FROM prompt_log)
         WHERE prompt_key IS NOT NULL AND target_family IS NOT NULL GROUP BY ALL)
SELECT *, (SELECT count(*) FROM lib l WHERE l.prompt_key = u.prompt_key AND l.target_family = u.target_family AND l.status = 'draft') AS drafts,
       coalesce((SELECT list_sort(list(DISTINCT l.target_family)) FROM lib l WHERE l.prompt_key = u.prompt_key AND l.status = 'approved'), []) AS covered,
       EXISTS (SELECT 1 FROM lib l WHERE l.prompt_key = u.prompt_key) AS live
FROM used u
WHERE NOT EXISTS (SELECT 1 FROM lib l WHERE l.prompt_key = u.prompt_key AND l.target_family = u.target_family AND l.status = 'approved')
