-- Reference answer: per live prompt key, approved family coverage.
WITH /*EVENTS*/,
lib AS (SELECT * FROM events WHERE rn_desc = 1 AND op <> 'delete'),
k AS (SELECT prompt_key, count(*) AS variants, count(*) FILTER (WHERE status = 'approved') AS approved,
             list_sort(list_intersect(['claude', 'gemini', 'gpt4o', 'llama'],
                       coalesce(list(DISTINCT target_family) FILTER (WHERE status = 'approved'), []))) AS cov,
             min(tier_now) AS min_tier
      FROM lib GROUP BY prompt_key)
SELECT prompt_key, variants, approved, cov AS families_covered,
       list_sort(list_filter(['claude', 'gemini', 'gpt4o', 'llama'], lambda x: NOT list_contains(cov, x))) AS families_missing, min_tier
FROM k
