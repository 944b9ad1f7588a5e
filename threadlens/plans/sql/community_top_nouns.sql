WITH cur AS (
  SELECT * FROM comment_feed
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC) = 1
),
alive AS (
  SELECT lower(community) AS community, created_utc, id, link_id, score, body
  FROM cur WHERE body IS NOT NULL AND body NOT IN ('[deleted]', '[removed]')
),
tok AS (
  SELECT community, created_utc, id, link_id, score, unnest(flatten(list_transform(regexp_extract_all(regexp_replace(translate(lower(regexp_replace(replace(body, 'İ', 'i̇'), '(\pL[\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}''.:·’\x{2018}\x{2024}\x{fe52}\x{ff07}\x{ff0e}]*)Σ([\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}''.:·’\x{2018}\x{2024}\x{fe52}\x{ff07}\x{ff0e}]*)([^\pL\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}''.:·’\x{2018}\x{2024}\x{fe52}\x{ff07}\x{ff0e}]|$)', '\1ς\2\3', 'g')), '!"#$%&''()*+,-./:;<=>?@[\]^_`{|}~’', ''), '([«»“”‘„])', ' \1 ', 'g'), '[^\t\n\x0b\x0c\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'), lambda t: CASE t WHEN 'cannot' THEN ['can', 'not'] WHEN 'gimme' THEN ['gim', 'me'] WHEN 'gonna' THEN ['gon', 'na'] WHEN 'gotta' THEN ['got', 'ta'] WHEN 'lemme' THEN ['lem', 'me'] WHEN 'wanna' THEN ['wan', 'na'] ELSE [t] END))) AS word
  FROM alive
),
kept AS (SELECT * FROM tok WHERE lower(word) NOT IN (SELECT word FROM stop_words WHERE list_name = 'extended')),
nouns AS (
  SELECT k.*, CASE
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
  FROM kept k LEFT JOIN lexicon l ON l.word = k.word
)
SELECT community, word, count, CAST(rank AS INTEGER) AS rank FROM (
  SELECT community, word, count(*) AS count,
         row_number() OVER (PARTITION BY community ORDER BY count(*) DESC, word) AS rank
  FROM nouns WHERE tag IN ('NN', 'NNS', 'NNP', 'NNPS') GROUP BY community, word
) WHERE rank <= 100
