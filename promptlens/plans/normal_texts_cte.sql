-- Distinct non-blank prompts with their normal form (NFC, lower case, white space collapsed, trimmed).
normal AS (
  SELECT prompt_id, user_id, ts,
         regexp_replace(regexp_replace(lower(nfc_normalize(text)), '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+', ' ', 'g'), '^ | $', '', 'g') AS normal_text
  FROM (SELECT DISTINCT ON (prompt_id) * FROM prompt_log)
  WHERE text IS NOT NULL AND regexp_matches(text, '[^\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]')
)
