WITH cur AS (
  SELECT * FROM comment_feed
  WHERE lower(community) = 'globalaffairs'
    AND created_utc > epoch(TIMESTAMPTZ '2024-03-30 00:00:00+00') - 3600
    AND created_utc <= epoch(TIMESTAMPTZ '2024-03-30 00:00:00+00')
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC) = 1
),
newest AS (SELECT * FROM cur ORDER BY created_utc DESC, id DESC LIMIT 1000)
SELECT replace(replace(CAST(created_utc AS VARCHAR), chr(10), ''), '&#x200B', '') AS time, replace(replace(id, chr(10), ''), '&#x200B', '') AS comment_id, replace(replace(link_id, chr(10), ''), '&#x200B', '') AS link_id,
       replace(replace(body, chr(10), ''), '&#x200B', '') AS comment, replace(replace(CAST(score AS VARCHAR), chr(10), ''), '&#x200B', '') AS score
FROM newest
