SELECT created_utc AS time, id AS comment_id, link_id, body AS comment, score
FROM comment_feed
