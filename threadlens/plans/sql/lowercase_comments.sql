WITH delivered AS (SELECT DISTINCT id, received_at, body FROM comment_feed WHERE body IS NOT NULL)
SELECT id, received_at, lower(regexp_replace(replace(body, 'İ', 'i̇'), '(\pL[\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}''.:·’\x{2018}\x{2024}\x{fe52}\x{ff07}\x{ff0e}]*)Σ([\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}''.:·’\x{2018}\x{2024}\x{fe52}\x{ff07}\x{ff0e}]*)([^\pL\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}''.:·’\x{2018}\x{2024}\x{fe52}\x{ff07}\x{ff0e}]|$)', '\1ς\2\3', 'g')) AS lower FROM delivered
