WITH links AS (
    SELECT user_index, domain, 1 / sqrt((books_count + music_count) * fans) AS weight,
           (max(user_index) OVER () + dense_rank() OVER (ORDER BY domain, item))::INT AS node
    FROM dense_likes
)
SELECT user_index AS src, node AS dst, domain, weight FROM links
UNION ALL
SELECT node, user_index, domain, weight FROM links
