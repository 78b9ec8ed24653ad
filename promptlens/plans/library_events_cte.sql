-- Snapshot and distinct change rows of each variant replayed in order, in DuckDB SQL.
events AS (
  WITH ch AS (SELECT DISTINCT ON (change_id) * FROM library_changes),
  ev AS (
    SELECT variant_id, 0 AS src, updated_at AS ev_at, CAST(NULL AS BIGINT) AS change_id, 'snapshot' AS op, prompt_key,
           target_family, tier, owner_id, status, text FROM prompt_library
    UNION ALL
    SELECT variant_id, 1, changed_at, change_id, op, prompt_key, target_family, CASE WHEN op <> 'delete' THEN tier END,
           CAST(NULL AS BIGINT), status, text FROM ch WHERE op IN ('insert', 'update', 'delete')
  ), seg AS (
    SELECT *, sum(CASE WHEN op = 'delete' THEN 1 ELSE 0 END) OVER (PARTITION BY variant_id ORDER BY src, ev_at, change_id
                                                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sg
    FROM ev
  )
  SELECT *,
    last_value(tier IGNORE NULLS) OVER (PARTITION BY variant_id, sg ORDER BY src, ev_at, change_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tier_now,
    first_value(owner_id IGNORE NULLS) OVER (PARTITION BY variant_id ORDER BY src, ev_at, change_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS owner_now,
    lead(ev_at) OVER (PARTITION BY variant_id ORDER BY src, ev_at, change_id) AS next_at,
    row_number() OVER (PARTITION BY variant_id ORDER BY src DESC, ev_at DESC, change_id DESC) AS rn_desc
  FROM seg
)
