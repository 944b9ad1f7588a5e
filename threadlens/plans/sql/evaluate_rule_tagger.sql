WITH pairs AS (
  SELECT sentence_id, split, unnest(tokens) AS token, unnest(tags) AS gold
  FROM tagged_sentences WHERE len(tokens) = len(tags)
),
k AS (SELECT lower(regexp_replace(replace(token, 'İ', 'i̇'), '(\pL[\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}''.:·’\x{2018}\x{2024}\x{fe52}\x{ff07}\x{ff0e}]*)Σ([\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}''.:·’\x{2018}\x{2024}\x{fe52}\x{ff07}\x{ff0e}]*)([^\pL\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}''.:·’\x{2018}\x{2024}\x{fe52}\x{ff07}\x{ff0e}]|$)', '\1ς\2\3', 'g')) AS word, gold FROM pairs WHERE split = 'test'),
tagged AS (SELECT k.gold, CASE
    WHEN l.tag IS NOT NULL THEN l.tag
    WHEN regexp_full_match(k.word, '[0-9]+') THEN 'CD'
    WHEN NOT regexp_matches(k.word, '\pL') THEN 'SYM'
    WHEN length(k.word) >= 6 AND suffix(k.word, 'ing') THEN 'VBG'
    WHEN length(k.word) >= 5 AND suffix(k.word, 'ed') THEN 'VBD'
    WHEN length(k.word) >= 5 AND suffix(k.word, 'ly') THEN 'RB'
    WHEN regexp_full_match(k.word, '(?s).{2,}(ous|ful|ive|able|ible|less)') THEN 'JJ'
    WHEN regexp_matches(k.word, '[^isu]s$') THEN 'NNS'
    ELSE 'NN'
  END AS predicted FROM k LEFT JOIN lexicon l ON l.word = k.word),
gold AS (
  SELECT gold AS tag, count(*) AS tokens, count(*) FILTER (WHERE predicted = gold) AS correct
  FROM tagged GROUP BY gold
),
pred AS (SELECT predicted AS tag, count(*) AS predicted FROM tagged GROUP BY predicted)
SELECT g.tag, g.tokens, g.correct, coalesce(p.predicted, 0) AS predicted
FROM gold g LEFT JOIN pred p ON p.tag = g.tag
