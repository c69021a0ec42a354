SELECT customer_id, m.product_id AS music_id, m.review_date AS music_date,
       first(b.product_id ORDER BY b.review_date DESC, b.product_id) AS book_id,
       max(b.review_date) AS book_date
FROM like_reviews m JOIN like_reviews b USING (customer_id)
WHERE m.domain = 'music' AND b.domain = 'books' AND m.review_date - b.review_date BETWEEN 0 AND 30
GROUP BY ALL
