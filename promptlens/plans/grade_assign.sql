-- Reference answer: grade, label and note recomputed from each judge-sent total.
WITH /*PARSED*/,
g AS (SELECT reply_id, total, grade AS sent,
        CASE WHEN total BETWEEN 90 AND 100 THEN 'S' WHEN total BETWEEN 80 AND 89 THEN 'A' WHEN total BETWEEN 65 AND 79 THEN 'B'
             WHEN total BETWEEN 50 AND 64 THEN 'C' WHEN total BETWEEN 35 AND 49 THEN 'D' WHEN total BETWEEN 0 AND 34 THEN 'F' END AS grade
      FROM parsed WHERE outcome = 'ok')
SELECT reply_id, total, g.grade, b.label AS grade_label, b.note, coalesce(sent = g.grade, false) AS matches
FROM g LEFT JOIN (VALUES ('S', 'Elite', 'Add to the library as it is'), ('A', 'Strong', 'Add to the library after fixing the listed issue'),
   ('B', 'Adequate', 'Ask an owner to review before adding'), ('C', 'Weak', 'Keep out of the library; rewrite the lowest dimensions first'),
   ('D', 'Poor', 'Keep out of the library; expect repeated attempts'), ('F', 'Broken', 'Start over: the task itself is unclear')) b(grade, label, note)
  ON b.grade = g.grade
