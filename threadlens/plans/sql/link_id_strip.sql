SELECT DISTINCT link_id,
  CASE WHEN strpos(link_id, '_') > 0 THEN split_part(link_id, '_', 2) END AS thread
FROM comment_feed
