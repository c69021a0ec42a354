SELECT customer_id, product_id, star_rating, CASE WHEN product_id IS NOT NULL THEN
    dense_rank() OVER (ORDER BY product_id NULLS LAST)::INT
END AS product_id_index
FROM book_reviews
