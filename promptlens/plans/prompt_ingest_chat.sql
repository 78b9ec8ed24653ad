-- Reference answer: non-blank user turns of the chat log as prompts.
SELECT conv_id * 10000 + turn AS prompt_id, conv_id, turn, user_id, ts, model, text
FROM (SELECT DISTINCT ON (conv_id, turn) * FROM chat_turns)
WHERE lower(regexp_replace(role, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g')) = 'user'
  AND text IS NOT NULL AND regexp_matches(text, '[^\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]')
