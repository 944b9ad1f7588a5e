SELECT CAST(time AS DOUBLE) AS time, comment_id, link_id, nullif(comment, '') AS comment,
       CAST(score AS BIGINT) AS score, source_file
FROM landing_comments
WHERE coalesce(regexp_full_match(time, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false)
  AND coalesce(regexp_full_match(score, '[+-]?[0-9]+'), false)
  AND try_cast(score AS BIGINT) IS NOT NULL
