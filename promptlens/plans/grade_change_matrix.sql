-- Reference answer: prompts per tier and grade pair across the scorer upgrade.
WITH l AS (SELECT prompt_id, model_version, arg_max({'t': total, 'tier': tier}, scored_at) AS r FROM score_runs GROUP BY ALL),
b AS (SELECT prompt_id, r.t AS tb, r.tier AS tier FROM l WHERE model_version = '2026-02'),
a AS (SELECT prompt_id, r.t AS ta FROM l WHERE model_version = '2026-05'),
g AS (SELECT tier,
        coalesce(CASE WHEN tb BETWEEN 90 AND 100 THEN 'S' WHEN tb BETWEEN 80 AND 89 THEN 'A' WHEN tb BETWEEN 65 AND 79 THEN 'B'
             WHEN tb BETWEEN 50 AND 64 THEN 'C' WHEN tb BETWEEN 35 AND 49 THEN 'D' WHEN tb BETWEEN 0 AND 34 THEN 'F' END, 'none') AS grade_before,
        coalesce(CASE WHEN ta BETWEEN 90 AND 100 THEN 'S' WHEN ta BETWEEN 80 AND 89 THEN 'A' WHEN ta BETWEEN 65 AND 79 THEN 'B'
             WHEN ta BETWEEN 50 AND 64 THEN 'C' WHEN ta BETWEEN 35 AND 49 THEN 'D' WHEN ta BETWEEN 0 AND 34 THEN 'F' END, 'none') AS grade_after
      FROM b JOIN a USING (prompt_id))
SELECT tier, grade_before, grade_after, count(*) AS prompts FROM g GROUP BY ALL
