SELECT customer_id,
       list(product_id ORDER BY product_id) FILTER (item IS NOT NULL) AS book_ids,
       list(item ORDER BY item) FILTER (item IS NOT NULL) AS book_id_indexes,
       count(*) FILTER (item IS NULL)::INT AS unknown_books
FROM likes LEFT JOIN dense_products USING (domain, product_id)
WHERE domain = 'books'
GROUP BY customer_id
HAVING count(item) > 0
