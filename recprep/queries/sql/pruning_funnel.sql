WITH staged AS (
    SELECT 'reviews' AS stage, domain, customer_id, product_id, 1 AS one FROM reviews
    UNION ALL SELECT 'positive', domain, customer_id, product_id, 1 FROM reviews
              WHERE star_rating > 3
    UNION ALL SELECT 'likes', domain, customer_id, product_id, 1 FROM likes
    UNION ALL SELECT 'popular', domain, customer_id, product_id, 1 FROM popular_likes
    UNION ALL SELECT 'shared', domain, customer_id, product_id, 1 FROM popular_likes
              QUALIFY count(DISTINCT domain) OVER (PARTITION BY customer_id) = 2
    UNION ALL SELECT 'dense', domain, customer_id, product_id, 1 FROM pruned_likes
),
stages AS (
    SELECT domain, unnest(['reviews', 'positive', 'likes', 'popular', 'shared', 'dense']) AS stage
    FROM domains
)
SELECT domain, stage, count(one) AS row_count,
       count(DISTINCT customer_id) AS users, count(DISTINCT product_id) AS items
FROM stages LEFT JOIN staged USING (domain, stage)
GROUP BY domain, stage
