WITH cur AS (
  SELECT * FROM comment_feed
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC) = 1
),
alive AS (
  SELECT lower(community) AS community, created_utc, id, link_id, score, body
  FROM cur WHERE body IS NOT NULL AND body NOT IN ('[deleted]', '[removed]')
),
stops AS (SELECT list(DISTINCT word) AS words FROM stop_words WHERE list_name = 'extended'),
w AS (
  SELECT id, community, to_timestamp(floor(created_utc / 3600) * 3600) AS hour_start,
         list_filter(regexp_extract_all(translate(lower(regexp_replace(replace(body, 'İ', 'i̇'), '(\pL[\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}''.:·’\x{2018}\x{2024}\x{fe52}\x{ff07}\x{ff0e}]*)Σ([\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}''.:·’\x{2018}\x{2024}\x{fe52}\x{ff07}\x{ff0e}]*)([^\pL\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}''.:·’\x{2018}\x{2024}\x{fe52}\x{ff07}\x{ff0e}]|$)', '\1ς\2\3', 'g')), '!"#$%&''()*+,-./:;<=>?@[\]^_`{|}~', ''), '[^ \t\n\r\x0b\x0c]+'), lambda t: NOT list_contains(stops.words, t)) AS words
  FROM alive CROSS JOIN stops
)
SELECT id, community, hour_start, CAST(generate_subscripts(words, 1) - 1 AS INTEGER) AS pos,
       unnest(words) AS word
FROM w
