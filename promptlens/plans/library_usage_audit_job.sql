-- Reference answer: the library's versions of each governed prompt's key at the moment it was sent.
WITH /*EVENTS*/,
versions AS (SELECT prompt_key, target_family, status, ev_at, next_at FROM events WHERE op <> 'delete'),
used AS (SELECT DISTINCT ON (prompt_id) prompt_id, user_id, prompt_key, target_family, ts FROM prompt_log WHERE prompt_key IS NOT NULL)
SELECT u.prompt_id, u.user_id, u.prompt_key, u.target_family, u.ts,
       CASE WHEN count(*) FILTER (v.status = 'approved' AND v.target_family = u.target_family) > 0 THEN 'approved'
            WHEN count(*) FILTER (v.status = 'approved') > 0 THEN 'other_family'
            WHEN count(v.prompt_key) > 0 THEN 'unapproved' ELSE 'none' END AS standing,
       count(v.prompt_key) AS variants
FROM used u LEFT JOIN versions v ON v.prompt_key = u.prompt_key AND v.ev_at <= u.ts AND (v.next_at IS NULL OR u.ts < v.next_at)
GROUP BY ALL
