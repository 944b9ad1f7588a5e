SELECT id, created_utc, received_at, community FROM comment_feed
WHERE lower(community) = 'globalaffairs'
