WITH cur AS (
  SELECT * FROM comment_feed
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC) = 1
)
SELECT lower(community) AS community, to_timestamp(floor(created_utc / 3600) * 3600) AS hour_start, count(*) AS comments,
       count(DISTINCT link_id) AS threads, sum(score) AS total_score,
       count(*) FILTER (WHERE body IN ('[deleted]', '[removed]')) AS deleted
FROM cur GROUP BY ALL
