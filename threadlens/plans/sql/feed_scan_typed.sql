SELECT community, created_utc, id, link_id, body, score FROM comment_feed
