WITH shared AS (
    SELECT customer_id FROM reviews WHERE star_rating > 3 GROUP BY ALL HAVING count(DISTINCT domain) = 2
)
SELECT domain, customer_id, product_id, books_count, music_count
FROM likes JOIN shared USING (customer_id) JOIN like_counts USING (customer_id)
