-- Reference answer: tier-1 prompts before and after the scorer upgrade, with status.
WITH l AS (SELECT prompt_id, model_version, arg_max({'t': total, 'tier': tier}, scored_at) AS r FROM score_runs GROUP BY ALL),
b AS (SELECT prompt_id, r.t AS before_total, r.tier AS tier FROM l WHERE model_version = '2026-02'),
a AS (SELECT prompt_id, r.t AS after_total FROM l WHERE model_version = '2026-05'),
j AS (SELECT b.prompt_id, before_total, after_total, a.prompt_id IS NOT NULL AS has_after, CAST(after_total - before_total AS INT) AS delta
      FROM b LEFT JOIN a USING (prompt_id) WHERE b.tier = 1)
SELECT prompt_id, before_total, after_total, delta,
       CASE WHEN before_total BETWEEN 90 AND 100 THEN 'S' WHEN before_total BETWEEN 80 AND 89 THEN 'A' WHEN before_total BETWEEN 65 AND 79 THEN 'B'
            WHEN before_total BETWEEN 50 AND 64 THEN 'C' WHEN before_total BETWEEN 35 AND 49 THEN 'D' WHEN before_total BETWEEN 0 AND 34 THEN 'F' END AS grade_before,
       CASE WHEN after_total BETWEEN 90 AND 100 THEN 'S' WHEN after_total BETWEEN 80 AND 89 THEN 'A' WHEN after_total BETWEEN 65 AND 79 THEN 'B'
            WHEN after_total BETWEEN 50 AND 64 THEN 'C' WHEN after_total BETWEEN 35 AND 49 THEN 'D' WHEN after_total BETWEEN 0 AND 34 THEN 'F' END AS grade_after,
       CASE WHEN NOT has_after THEN 'missing' WHEN delta IS NULL THEN 'unknown' WHEN delta < -5 THEN 'regressed' WHEN delta > 5 THEN 'improved' ELSE 'stable' END AS status
FROM j
