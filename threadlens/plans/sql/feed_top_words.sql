WITH cur AS (
  SELECT * FROM comment_feed
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC) = 1
),
alive AS (
  SELECT lower(community) AS community, created_utc, id, link_id, score, body
  FROM cur WHERE body IS NOT NULL AND body NOT IN ('[deleted]', '[removed]')
),
words AS (
  SELECT community, created_utc, id, unnest(regexp_extract_all(translate(lower(regexp_replace(replace(body, 'İ', 'i̇'), '(\pL[\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}''.:·’\x{2018}\x{2024}\x{fe52}\x{ff07}\x{ff0e}]*)Σ([\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}''.:·’\x{2018}\x{2024}\x{fe52}\x{ff07}\x{ff0e}]*)([^\pL\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}''.:·’\x{2018}\x{2024}\x{fe52}\x{ff07}\x{ff0e}]|$)', '\1ς\2\3', 'g')), '!"#$%&''()*+,-./:;<=>?@[\]^_`{|}~', ''), '[^ \t\n\r\x0b\x0c]+')) AS word FROM alive
),
kept AS (SELECT * FROM words WHERE word NOT IN (SELECT word FROM stop_words WHERE list_name = 'extended'))
SELECT word, count, CAST(rank AS INTEGER) AS rank FROM (
  SELECT word, count(*) AS count, row_number() OVER (ORDER BY count(*) DESC, word) AS rank
  FROM kept GROUP BY word
) WHERE rank <= 100
