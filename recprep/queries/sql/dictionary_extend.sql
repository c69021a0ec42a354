WITH members (kind, raw_id, is_old) AS (
    SELECT 'customer', customer_id, true FROM dense_likes
    UNION SELECT kind, product_id, true FROM dense_likes
    UNION SELECT 'customer', customer_id, false FROM changed_dense_likes
    UNION SELECT kind, product_id, false FROM changed_dense_likes
)
SELECT kind, raw_id,
       row_number() OVER (PARTITION BY kind ORDER BY bool_or(is_old) DESC, raw_id)::INT AS id_index,
       CASE WHEN count(*) = 2 THEN 'kept' WHEN bool_or(is_old) THEN 'retired' ELSE 'added' END
           AS status
FROM members
GROUP BY kind, raw_id
