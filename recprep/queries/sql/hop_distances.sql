WITH RECURSIVE links (kind, node_id, next_kind, next_id) AS (
    SELECT 'customer', customer_id, kind, product_id FROM dense_likes
    UNION ALL
    SELECT kind, product_id, 'customer', customer_id FROM dense_likes
),
reached (kind, node_id, hops) USING KEY (kind, node_id) AS (
    (SELECT kind, product_id, 0 FROM dense_products WHERE kind = 'book'
     ORDER BY fans DESC, product_id LIMIT 1)
    UNION ALL
    SELECT DISTINCT next_kind, next_id, reached.hops + 1
    FROM reached
    JOIN links USING (kind, node_id)
    ANTI JOIN recurring.reached known ON known.kind = next_kind AND known.node_id = next_id
)
SELECT kind, node_id, hops
FROM (SELECT DISTINCT kind, node_id FROM links) LEFT JOIN reached USING (kind, node_id)
