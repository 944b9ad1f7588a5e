SELECT community, created_utc, id, link_id, body, score, received_at
FROM comment_feed
QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC) = 1
