WITH liked AS (
    SELECT DISTINCT side, customer_id_index AS person, product_id_index AS item
    FROM shared_reviews
    WHERE star_rating > 3 AND product_id IS NOT NULL
),
by_side AS (
    SELECT side, a.person AS src, b.person AS dst, count(*) AS weight
    FROM liked a JOIN liked b USING (side, item)
    WHERE a.person < b.person
    GROUP BY ALL
)
SELECT side || '_products' AS edge_set, a.item AS src, b.item AS dst, count(*) AS weight
FROM liked a JOIN liked b USING (side, person)
WHERE a.item < b.item
GROUP BY ALL
UNION ALL
SELECT 'customers_by_' || side, src, dst, weight FROM by_side
UNION ALL
SELECT 'customers', src, dst, sum(weight)::BIGINT FROM by_side GROUP BY src, dst
