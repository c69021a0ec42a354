WITH RECURSIVE links (kind, node_id, next_kind, next_id) AS (
    SELECT 'customer', customer_id, kind, product_id FROM dense_likes
    UNION ALL
    SELECT kind, product_id, 'customer', customer_id FROM dense_likes
),
smallest (kind, node_id, component) USING KEY (kind, node_id) AS (
    SELECT 'customer', customer_id, customer_id FROM dense
    UNION ALL
    SELECT next_kind, next_id, min(smallest.component)
    FROM smallest
    JOIN links USING (kind, node_id)
    LEFT JOIN recurring.smallest known ON known.kind = next_kind AND known.node_id = next_id
    WHERE known.component IS NULL OR smallest.component < known.component
    GROUP BY next_kind, next_id
)
SELECT *, count(*) OVER (PARTITION BY component) AS component_size FROM smallest
