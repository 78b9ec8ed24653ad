-- Reference answer: the clean prompts table, one row per distinct prompt id with non-blank text.
SELECT prompt_id, user_id, lower(regexp_replace(team, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g')) AS team, ts, ingested_at, source,
       prompt_key, tier, target_family, text
FROM (SELECT DISTINCT ON (prompt_id) * FROM prompt_log)
WHERE text IS NOT NULL AND regexp_matches(text, '[^\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]')
