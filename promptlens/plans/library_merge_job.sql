-- Reference answer: the current library after applying the change feed to the snapshot.
WITH /*EVENTS*/
SELECT variant_id, prompt_key, target_family, tier_now AS tier, owner_now AS owner_id, status, text, ev_at AS updated_at
FROM events WHERE rn_desc = 1 AND op <> 'delete'
