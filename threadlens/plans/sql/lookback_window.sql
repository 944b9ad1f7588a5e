SELECT id, created_utc, received_at FROM comment_feed
WHERE created_utc > epoch(TIMESTAMPTZ '2024-03-20 00:00:00+00') - 7 * 86400
  AND created_utc <= epoch(TIMESTAMPTZ '2024-03-20 00:00:00+00')
