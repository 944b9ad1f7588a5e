WITH pairs AS (
  SELECT sentence_id, split, unnest(tokens) AS token, unnest(tags) AS gold
  FROM tagged_sentences WHERE len(tokens) = len(tags)
),
per_tag AS (
  SELECT lower(regexp_replace(replace(token, 'İ', 'i̇'), '(\pL[\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}''.:·’\x{2018}\x{2024}\x{fe52}\x{ff07}\x{ff0e}]*)Σ([\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}''.:·’\x{2018}\x{2024}\x{fe52}\x{ff07}\x{ff0e}]*)([^\pL\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}''.:·’\x{2018}\x{2024}\x{fe52}\x{ff07}\x{ff0e}]|$)', '\1ς\2\3', 'g')) AS word, gold AS tag, count(*) AS n FROM pairs WHERE split = 'train' GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY word ORDER BY n DESC, tag) AS rn,
         sum(n) OVER (PARTITION BY word) AS count
  FROM per_tag
)
SELECT word, tag, CAST(count AS BIGINT) AS count, n / count AS share FROM ranked WHERE rn = 1
