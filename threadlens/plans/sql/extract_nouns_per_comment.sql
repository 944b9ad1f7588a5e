WITH delivered AS (SELECT DISTINCT id, received_at, body FROM comment_feed WHERE body IS NOT NULL),
stops AS (SELECT list(DISTINCT word) AS words FROM stop_words WHERE list_name = 'extended'),
toks AS (
  SELECT id, received_at,
         list_filter(flatten(list_transform(regexp_extract_all(regexp_replace(translate(lower(regexp_replace(replace(body, 'İ', 'i̇'), '(\pL[\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}''.:·’\x{2018}\x{2024}\x{fe52}\x{ff07}\x{ff0e}]*)Σ([\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}''.:·’\x{2018}\x{2024}\x{fe52}\x{ff07}\x{ff0e}]*)([^\pL\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}''.:·’\x{2018}\x{2024}\x{fe52}\x{ff07}\x{ff0e}]|$)', '\1ς\2\3', 'g')), '!"#$%&''()*+,-./:;<=>?@[\]^_`{|}~’', ''), '([«»“”‘„])', ' \1 ', 'g'), '[^\t\n\x0b\x0c\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'), lambda t: CASE t WHEN 'cannot' THEN ['can', 'not'] WHEN 'gimme' THEN ['gim', 'me'] WHEN 'gonna' THEN ['gon', 'na'] WHEN 'gotta' THEN ['got', 'ta'] WHEN 'lemme' THEN ['lem', 'me'] WHEN 'wanna' THEN ['wan', 'na'] ELSE [t] END)), lambda t: NOT list_contains(stops.words, lower(t))) AS tokens
  FROM delivered CROSS JOIN stops
),
k AS (
  SELECT id, received_at, unnest(tokens) AS word, CAST(generate_subscripts(tokens, 1) - 1 AS INTEGER) AS pos
  FROM toks
),
tagged AS (
  SELECT k.id, k.received_at, k.pos, k.word, CASE
    WHEN l.tag IS NOT NULL THEN l.tag
    WHEN regexp_full_match(k.word, '[0-9]+') THEN 'CD'
    WHEN NOT regexp_matches(k.word, '\pL') THEN 'SYM'
    WHEN length(k.word) >= 6 AND suffix(k.word, 'ing') THEN 'VBG'
    WHEN length(k.word) >= 5 AND suffix(k.word, 'ed') THEN 'VBD'
    WHEN length(k.word) >= 5 AND suffix(k.word, 'ly') THEN 'RB'
    WHEN regexp_full_match(k.word, '(?s).{2,}(ous|ful|ive|able|ible|less)') THEN 'JJ'
    WHEN regexp_matches(k.word, '[^isu]s$') THEN 'NNS'
    ELSE 'NN'
  END AS tag
  FROM k LEFT JOIN lexicon l ON l.word = k.word
),
nouns AS (
  SELECT id, received_at, list(word ORDER BY pos) AS nouns FROM tagged
  WHERE tag IN ('NN', 'NNS', 'NNP', 'NNPS') GROUP BY id, received_at
)
SELECT d.id, d.received_at, coalesce(n.nouns, []::VARCHAR[]) AS nouns
FROM delivered d LEFT JOIN nouns n ON n.id = d.id AND n.received_at = d.received_at
