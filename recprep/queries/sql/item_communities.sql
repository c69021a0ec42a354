WITH RECURSIVE spread (step, product_id, community) AS (
    SELECT 0, product_id, product_id FROM dense_products WHERE domain = 'music'
    UNION ALL
    SELECT step + 1, other_id, first(community ORDER BY votes DESC, community)
    FROM (
        SELECT step, other_id, community, sum(weight) AS votes
        FROM spread JOIN neighbors USING (product_id)
        WHERE domain = 'music' AND step < 10
        GROUP BY step, other_id, community
    )
    GROUP BY step, other_id
)
SELECT product_id, community, count(*) OVER (PARTITION BY community) AS community_size
FROM spread
WHERE step = 10
