-- Reference answer: non-overlapping price intervals per model (latest valid_from wins an overlap).
WITH b AS (SELECT model, valid_from AS b FROM model_prices UNION SELECT model, valid_to FROM model_prices WHERE valid_to IS NOT NULL),
e AS (SELECT model, b, lead(b) OVER (PARTITION BY model ORDER BY b) AS e FROM b),
w AS (SELECT e.model, e.b, e.e,
             arg_max({'price_id': p.price_id, 'family': p.family, 'i': p.input_per_million, 'o': p.output_per_million},
                     (p.valid_from, p.price_id)) AS r
      FROM e JOIN model_prices p ON p.model = e.model AND p.valid_from <= e.b AND (p.valid_to IS NULL OR p.valid_to > e.b)
      GROUP BY e.model, e.b, e.e),
runs AS (SELECT *, CASE WHEN lag(r.price_id) OVER (PARTITION BY model ORDER BY b) = r.price_id
                         AND lag(e) OVER (PARTITION BY model ORDER BY b) = b THEN 0 ELSE 1 END AS nw FROM w),
g AS (SELECT *, sum(nw) OVER (PARTITION BY model ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM runs)
SELECT model, any_value(r.family) AS family, any_value(r.price_id) AS price_id, min(b) AS from_ts,
       CASE WHEN bool_or(e IS NULL) THEN NULL ELSE max(e) END AS to_ts,
       any_value(r.i) AS input_per_million, any_value(r.o) AS output_per_million
FROM g GROUP BY model, run
