-- Rubric scorecards of the distinct non-blank prompts of prompt_log, in DuckDB SQL.
-- Used as a common table expression by the reference queries that start from scorecards.
scorecards AS (
  WITH base AS (
    SELECT DISTINCT ON (prompt_id) *
    FROM prompt_log
    WHERE text IS NOT NULL
      AND regexp_matches(text, '[^\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]')
  ), folded AS (
    SELECT *, regexp_replace(translate(text, chr(8217) || chr(160) || chr(8211) || chr(8212) || chr(8220) || chr(8221), '''' || ' --""'),
                             '[^\x00-\x7F]', '_', 'g') AS f
    FROM base
  ), cues AS (
    SELECT *,
      CAST(regexp_matches(lower(f), '\b(analy[sz]e|generate|return|review(ing)?|identify|summari[sz]e|classify|extract|compare|translate|write|evaluate)\b') AS INT) AS action,
      CAST(regexp_matches(lower(f), '\b(help me|need help|tell me|take a look|look at it|explain it)\b') AS INT) AS vague,
      CAST(regexp_matches(lower(f), '\b(the following|attached|below)\b|\btask:') AS INT) AS target,
      CAST(regexp_matches(lower(f), '\b(only|focus on|specifically|limited to)\b') AS INT) AS scope,
      CAST(regexp_matches(lower(f), '(^|[.!?\n] *)(you are|act as|as|i''m|i am) an?\b') AS INT) AS persona,
      CAST(regexp_matches(f, '\b[A-Z]{2,}\b|[a-z] [A-Z][a-z]+') AS INT) AS domain,
      CAST(regexp_matches(lower(f), '\b(audience|client-facing|for (\w+[ \n]){0,2}(investor|user|customer|developer|beginner|student|executive)s?)\b') AS INT) AS audience,
      CAST(regexp_matches(lower(f), '\b(reference|according to|based on)\b') AS INT) AS source_cue,
      CAST(regexp_matches(lower(f), '\b(years of|background:|context:)') AS INT) AS background,
      CAST(regexp_matches(lower(f), '\b(json|xml|csv|yaml|markdown|table|format)\b') AS INT) AS fmt,
      CAST(regexp_matches(lower(f), '\b(each (item|paragraph|row|entry)|numbered|bullets?|must have)\b') AS INT) AS structure,
      CAST(regexp_matches(lower(f), '\b(max(imum)?|at most|no more than|up to|under) [0-9]+') AS INT) AS cap,
      CAST(regexp_matches(lower(f), '\b(do not|don''t|ignore|exclude|avoid)\b') AS INT) AS exclusion,
      CAST(regexp_matches(lower(f), '\b(tone|end with|start with)\b') AS INT) AS tone,
      len(regexp_extract_all(lower(f), '\b(hi there|hello|please|kindly|possibly|thanks|thank you|appreciate|could you|can you|if you could)\b')) AS n_pleasantry,
      len(regexp_extract_all(lower(f), '\b(i''ve been working|i was wondering|i need help)\b')) AS n_preamble,
      len(regexp_extract_all(lower(f), '\b(i want you to|what i''m looking for|in other words)\b')) AS n_rephrase,
      CAST(regexp_matches(lower(f), '\bstep[ -]by[ -]step\b|\bfirst\b[^.\n]{0,200}\bthen\b') AS INT) AS steps,
      CAST(regexp_matches(lower(f), '\b(examples?|for instance)\b|\be\.g\.') AS INT) AS example,
      CAST(regexp_matches(lower(f), '</[a-z_]+>') AS INT) AS xml_tag,
      CAST(regexp_matches(lower(f), '(^|\n)#{1,6}[ ]') AS INT) AS md_header,
      CAST(regexp_matches(lower(f), ':[ ]*\n') AS INT) AS label_line,
      CAST(regexp_matches(lower(f), '(^|\n) *([0-9]+[.)]|[-*])[ ]') AS INT) AS list_item,
      CASE WHEN len(regexp_extract_all(text, '[^\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+')) < 6 THEN 1 ELSE 0 END AS terse,
      length(text) AS char_count
    FROM folded
  ), dims AS (
    SELECT *,
      n_pleasantry + n_preamble + n_rephrase AS filler,
      8 + 7*action + 3*target + 2*scope - 2*vague - 2*terse AS clarity,
      3 + 7*persona + 4*domain + 3*audience + 2*source_cue + background AS context,
      2 + 6*fmt + 3*structure + 3*cap + 3*exclusion + 3*tone AS specificity,
      greatest(0, 18 + 2*(CASE WHEN n_pleasantry + n_preamble + n_rephrase = 0 AND fmt + structure + cap + exclusion >= 3 THEN 1 ELSE 0 END)
                 - least(13, 2*(n_pleasantry + n_preamble + n_rephrase)) - 14*terse) AS efficiency,
      7 + 4*steps + 3*example + 3*list_item + 3*greatest(xml_tag, md_header, label_line) - 5*terse AS alignment,
      CAST(ceil(char_count / 4) AS BIGINT) AS prompt_tokens,
      100*(1 - fmt) + 150*(1 - cap) + 50*(1 - greatest(scope, exclusion)) AS response_waste
    FROM cues
  ), tot AS (
    SELECT *, clarity + context + specificity + efficiency + alignment AS total,
      300 + response_waste AS response_tokens,
      least(prompt_tokens, 3*filler) AS prompt_waste
    FROM dims
  ), tok AS (
    SELECT *, CASE WHEN total < 35 THEN 3 WHEN total < 50 THEN 2 ELSE 0 END AS followups
    FROM tot
  ), waste AS (
    SELECT *, followups * (prompt_tokens + response_tokens) AS retry_waste FROM tok
  )
  SELECT *,
    CAST(floor(100.0 * (prompt_waste + response_waste + retry_waste) / (prompt_tokens + response_tokens + retry_waste)) AS INT) AS waste_pct,
    CASE WHEN total BETWEEN 90 AND 100 THEN 'S' WHEN total BETWEEN 80 AND 89 THEN 'A' WHEN total BETWEEN 65 AND 79 THEN 'B'
         WHEN total BETWEEN 50 AND 64 THEN 'C' WHEN total BETWEEN 35 AND 49 THEN 'D' WHEN total BETWEEN 0 AND 34 THEN 'F' END AS grade,
    CASE WHEN total BETWEEN 90 AND 100 THEN 'Elite' WHEN total BETWEEN 80 AND 89 THEN 'Strong' WHEN total BETWEEN 65 AND 79 THEN 'Adequate'
         WHEN total BETWEEN 50 AND 64 THEN 'Weak' WHEN total BETWEEN 35 AND 49 THEN 'Poor' WHEN total BETWEEN 0 AND 34 THEN 'Broken' END AS grade_label,
    CASE WHEN total >= 85 THEN 'ready' WHEN total >= 65 THEN 'review' ELSE 'revise' END AS readiness
  FROM waste
)
