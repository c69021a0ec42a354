WITH RECURSIVE pruning (domain, customer_id, product_id, settled) AS (
    SELECT *, false FROM likes
    UNION ALL
    SELECT domain, customer_id, product_id, bool_and(stays) OVER ()
    FROM (
        SELECT *,
               count(*) OVER (PARTITION BY domain, product_id) >= 10
               AND count(*) FILTER (domain = 'books') OVER (PARTITION BY customer_id) >= 10
               AND count(*) FILTER (domain = 'music') OVER (PARTITION BY customer_id) >= 10 AS stays
        FROM pruning
        WHERE NOT settled
    )
    QUALIFY stays
)
SELECT domain, customer_id, product_id FROM pruning WHERE settled
