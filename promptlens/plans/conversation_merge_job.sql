-- Reference answer: the user turns of each conversation as one prompt, scored beside the first of them.
WITH asked AS (
  SELECT DISTINCT conv_id, turn, text FROM chat_turns
  WHERE lower(regexp_replace(role, '^\s+|\s+$', '', 'g')) = 'user' AND text IS NOT NULL
    AND regexp_matches(text, '[^\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]')
), merged AS (
  SELECT conv_id, count(*) AS user_turns, arg_min(text, turn) AS first_text, string_agg(text, chr(10) || chr(10) ORDER BY turn) AS merged_text
  FROM asked GROUP BY conv_id HAVING count(*) >= 2
), prompt_log AS (
  SELECT 2 * conv_id AS prompt_id, first_text AS text FROM merged UNION ALL SELECT 2 * conv_id + 1, merged_text FROM merged
), /*SCORECARDS*/
SELECT m.conv_id, m.user_turns, m.merged_text, CAST(a.total AS INT) AS before, CAST(b.total AS INT) AS after,
       list_filter([CASE WHEN b.clarity > a.clarity THEN 'clarity' END, CASE WHEN b.context > a.context THEN 'context' END,
                    CASE WHEN b.specificity > a.specificity THEN 'specificity' END, CASE WHEN b.efficiency > a.efficiency THEN 'efficiency' END,
                    CASE WHEN b.alignment > a.alignment THEN 'alignment' END], lambda x: x IS NOT NULL) AS gained, b.readiness
FROM merged m JOIN scorecards a ON a.prompt_id = 2 * m.conv_id JOIN scorecards b ON b.prompt_id = 2 * m.conv_id + 1
