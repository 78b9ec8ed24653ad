-- Reference answer: word and character counts and preview per distinct prompt, blank included.
SELECT prompt_id,
       CAST(coalesce(len(regexp_extract_all(text, '[^\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+')), 0) AS INT) AS word_count,
       CAST(coalesce(length(text), 0) AS INT) AS char_count,
       CAST(coalesce(length(text), 0) + coalesce(len(regexp_extract_all(text, '[\x{10000}-\x{10FFFF}]')), 0) AS INT) AS char_count_utf16,
       CASE WHEN length(text) > 65 THEN substring(text, 1, 65) || '…' ELSE text END AS preview
FROM (SELECT DISTINCT ON (prompt_id) prompt_id, text FROM prompt_log)
