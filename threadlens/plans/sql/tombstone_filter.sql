SELECT id, received_at, body FROM comment_feed
WHERE body IS NOT NULL AND body NOT IN ('[deleted]', '[removed]')
