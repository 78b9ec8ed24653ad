-- Reference answer for the streamed library merge: the batch merge of snapshot and change feed.
WITH /*EVENTS*/
SELECT variant_id, prompt_key, target_family, tier_now AS tier, status, text, ev_at AS updated_at
FROM events WHERE rn_desc = 1 AND op <> 'delete'
