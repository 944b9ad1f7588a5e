SELECT CAST(created_utc AS VARCHAR) AS time, id AS comment_id, link_id,
  body AS comment, CAST(score AS VARCHAR) AS score
FROM comment_feed
