WITH delivered AS (SELECT DISTINCT id, received_at, body FROM comment_feed WHERE body IS NOT NULL),
stops AS (SELECT list(DISTINCT word) AS words FROM stop_words WHERE list_name = 'basic')
SELECT id, received_at,
       list_filter(flatten(list_transform(regexp_extract_all(regexp_replace(translate(lower(regexp_replace(replace(body, 'İ', 'i̇'), '(\pL[\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}''.:·’\x{2018}\x{2024}\x{fe52}\x{ff07}\x{ff0e}]*)Σ([\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}''.:·’\x{2018}\x{2024}\x{fe52}\x{ff07}\x{ff0e}]*)([^\pL\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}''.:·’\x{2018}\x{2024}\x{fe52}\x{ff07}\x{ff0e}]|$)', '\1ς\2\3', 'g')), '!"#$%&''()*+,-./:;<=>?@[\]^_`{|}~’', ''), '([«»“”‘„])', ' \1 ', 'g'), '[^\t\n\x0b\x0c\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'), lambda t: CASE t WHEN 'cannot' THEN ['can', 'not'] WHEN 'gimme' THEN ['gim', 'me'] WHEN 'gonna' THEN ['gon', 'na'] WHEN 'gotta' THEN ['got', 'ta'] WHEN 'lemme' THEN ['lem', 'me'] WHEN 'wanna' THEN ['wan', 'na'] ELSE [t] END)), lambda t: NOT list_contains(stops.words, lower(t))) AS tokens
FROM delivered CROSS JOIN stops
