WITH cur AS (
  SELECT * FROM comment_feed
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC) = 1
),
alive AS (
  SELECT lower(community) AS community, created_utc, id, link_id, score, body
  FROM cur WHERE body IS NOT NULL AND body NOT IN ('[deleted]', '[removed]')
)
SELECT community, count(*) AS comments, avg(length(body)) AS mean_length,
       max(length(body)) AS max_length, count(*) FILTER (WHERE length(body) > 10000) AS long_comments
FROM alive GROUP BY community
