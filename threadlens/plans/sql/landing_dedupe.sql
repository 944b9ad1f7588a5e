WITH files AS (
  SELECT comment_id, count(DISTINCT source_file) AS files FROM landing_comments GROUP BY comment_id
),
latest AS (
  SELECT * FROM landing_comments
  QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY source_file DESC) = 1
)
SELECT l.comment_id, l.time, l.link_id, l.comment, l.score, l.source_file, f.files
FROM latest l JOIN files f ON f.comment_id = l.comment_id
