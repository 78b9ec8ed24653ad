-- Reference answer: one row per version of each library variant with its validity interval.
WITH /*EVENTS*/
SELECT variant_id, CAST(row_number() OVER (PARTITION BY variant_id ORDER BY src, ev_at, change_id) AS INT) AS version,
       prompt_key, target_family, tier_now AS tier, status, text, ev_at AS valid_from, next_at AS valid_to, next_at IS NULL AS is_current
FROM events WHERE op <> 'delete'
