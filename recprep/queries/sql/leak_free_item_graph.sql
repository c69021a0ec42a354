WITH training AS (FROM dense_likes WHERE domain = 'music' AND bin <> 0),
lists AS (
    SELECT a.item, count(DISTINCT customer_id) AS counts,
           list_sort(list(DISTINCT b.item) FILTER (a.item <> b.item)) AS others
    FROM training a JOIN training b USING (customer_id)
    GROUP BY a.item
)
SELECT item AS node, coalesce(others, []) AS neighbors, coalesce(counts, 0) AS counts,
       coalesce(len(others), 0)::INT AS neighbors_size
FROM dense_products LEFT JOIN lists USING (item)
WHERE domain = 'music'
