-- Reference answer: best approved variant per prompt key and family in the current library.
WITH /*EVENTS*/,
lib AS (SELECT variant_id, prompt_key, target_family, status, text, variant_id AS prompt_id FROM events WHERE rn_desc = 1 AND op <> 'delete'),
prompt_log AS (SELECT * FROM lib WHERE status = 'approved'),
/*SCORECARDS*/
SELECT prompt_key, target_family, arg_max(variant_id, (total, -variant_id)) AS variant_id, CAST(max(total) AS INT) AS total,
       arg_max(grade, (total, -variant_id)) AS grade, count(*) AS n_variants
FROM (SELECT l.*, s.total, s.grade FROM lib l JOIN (SELECT variant_id, total, grade FROM scorecards) s USING (variant_id)) GROUP BY ALL
