WITH cur AS (
  SELECT * FROM comment_feed
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC) = 1
)
SELECT community, id, created_utc, CAST(rank AS INTEGER) AS rank FROM (
  SELECT lower(community) AS community, id, created_utc,
         row_number() OVER (PARTITION BY lower(community) ORDER BY created_utc DESC, id DESC) AS rank
  FROM cur
) WHERE rank <= 1000
