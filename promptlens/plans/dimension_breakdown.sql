-- Reference answer: scorecards in long form, one row per prompt and dimension.
WITH /*SCORECARDS*/,
dims(dimension, position, label, abbr) AS (VALUES
  ('clarity', 1, 'Instruction Clarity', 'CLR'), ('context', 2, 'Context Completeness', 'CTX'),
  ('specificity', 3, 'Output Specificity', 'SPE'), ('efficiency', 4, 'Token Efficiency', 'TKN'),
  ('alignment', 5, 'Model Alignment', 'ALN')),
long AS (
  UNPIVOT (SELECT prompt_id, clarity, context, specificity, efficiency, alignment FROM scorecards)
  ON clarity, context, specificity, efficiency, alignment INTO NAME dimension VALUE score)
SELECT l.prompt_id, l.dimension, CAST(d.position AS INT) AS position, d.label, d.abbr, CAST(l.score AS INT) AS score,
       20 AS max_score, CAST(round(100.0 * l.score / 20) AS INT) AS pct
FROM long l JOIN dims d USING (dimension)
