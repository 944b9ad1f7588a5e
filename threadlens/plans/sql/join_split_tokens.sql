WITH delivered AS (SELECT DISTINCT id, received_at, body FROM comment_feed WHERE body IS NOT NULL),
stops AS (SELECT list(DISTINCT word) AS words FROM stop_words WHERE list_name = 'extended'),
words AS (
  SELECT id, received_at,
         array_to_string(list_filter(CASE WHEN regexp_replace(lower(regexp_replace(replace(body, 'İ', 'i̇'), '(\pL[\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}''.:·’\x{2018}\x{2024}\x{fe52}\x{ff07}\x{ff0e}]*)Σ([\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}''.:·’\x{2018}\x{2024}\x{fe52}\x{ff07}\x{ff0e}]*)([^\pL\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}''.:·’\x{2018}\x{2024}\x{fe52}\x{ff07}\x{ff0e}]|$)', '\1ς\2\3', 'g')), '[ \t\n\r\x0b\x0c]+$', '') = '' AND body <> '' THEN []::VARCHAR[] ELSE regexp_split_to_array(regexp_replace(lower(regexp_replace(replace(body, 'İ', 'i̇'), '(\pL[\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}''.:·’\x{2018}\x{2024}\x{fe52}\x{ff07}\x{ff0e}]*)Σ([\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}''.:·’\x{2018}\x{2024}\x{fe52}\x{ff07}\x{ff0e}]*)([^\pL\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}''.:·’\x{2018}\x{2024}\x{fe52}\x{ff07}\x{ff0e}]|$)', '\1ς\2\3', 'g')), '[ \t\n\r\x0b\x0c]+$', ''), '[ \t\n\r\x0b\x0c]') END, lambda t: NOT list_contains(stops.words, lower(t))), ',') AS packed
  FROM delivered CROSS JOIN stops
)
SELECT id, received_at, packed, string_split(packed, ',') AS unpacked FROM words
