-- Reference answer: approved variants whose rubric total fell between the library as of
-- 2026-04-01 00:00 UTC and the library after every change.
WITH before AS (
  WITH library_changes AS (SELECT * FROM main.library_changes WHERE changed_at <= TIMESTAMPTZ '2026-04-01 00:00:00+00'),
  /*EVENTS*/,
  lib AS (SELECT variant_id, prompt_key, target_family, tier_now AS tier, status, text, variant_id AS prompt_id
          FROM events WHERE rn_desc = 1 AND op <> 'delete'),
  prompt_log AS (SELECT * FROM lib WHERE status = 'approved'),
  /*SCORECARDS*/
  SELECT variant_id, total, grade FROM scorecards
), after AS (
  WITH /*EVENTS*/,
  lib AS (SELECT variant_id, prompt_key, target_family, tier_now AS tier, status, text, variant_id AS prompt_id
          FROM events WHERE rn_desc = 1 AND op <> 'delete'),
  prompt_log AS (SELECT * FROM lib WHERE status = 'approved'),
  /*SCORECARDS*/
  SELECT variant_id, prompt_key, target_family, tier, total, grade FROM scorecards
)
SELECT a.variant_id, a.prompt_key, a.target_family, a.tier, CAST(b.total AS INT) AS total_before,
       CAST(a.total AS INT) AS total_after, CAST(a.total - b.total AS INT) AS delta, b.grade AS grade_before,
       a.grade AS grade_after
FROM after a JOIN before b USING (variant_id)
WHERE a.total < b.total
