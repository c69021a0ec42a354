WITH earlier AS (
    SELECT customer_id, list_sort(list(domain || product_id)) AS had FROM dense_likes GROUP BY ALL
),
later AS (
    SELECT customer_id, list_sort(list(domain || product_id)) AS has
    FROM changed_dense_likes GROUP BY ALL
)
SELECT customer_id,
       CASE WHEN had IS NULL THEN 'entered' WHEN has IS NULL THEN 'left'
            WHEN had = has THEN 'unchanged' ELSE 'changed' END AS status,
       count(*) FILTER (domain = 'books')::INT AS books_count,
       count(*) FILTER (domain = 'music')::INT AS music_count
FROM (FROM earlier FULL JOIN later USING (customer_id)) LEFT JOIN changed_likes USING (customer_id)
GROUP BY ALL
