SELECT source_file, count(*) AS rows,
  count(*) FILTER (WHERE NOT coalesce(regexp_full_match(time, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false)) AS bad_time,
  count(*) FILTER (WHERE NOT coalesce(regexp_full_match(score, '[+-]?[0-9]+'), false)) AS bad_score,
  count(*) FILTER (WHERE comment IN ('[deleted]', '[removed]')) AS tombstones,
  count(*) FILTER (WHERE regexp_full_match(comment, '[\t\n\x0b\x0c\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*') OR comment = 'None') AS empty,
  count(*) > 1000 AS over_cap
FROM landing_comments GROUP BY source_file
