WITH later AS (
    SELECT domain, a.product_id, b.product_id AS other_id, count(*) AS weight
    FROM changed_dense_likes a JOIN changed_dense_likes b USING (domain, customer_id)
    GROUP BY ALL
)
SELECT domain, product_id AS src, other_id AS dst,
       coalesce(neighbors.weight, 0) AS old_weight, coalesce(later.weight, 0) AS new_weight
FROM neighbors FULL JOIN later USING (domain, product_id, other_id)
WHERE src < dst AND old_weight <> new_weight
