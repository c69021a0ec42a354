SELECT b.product_id AS book_id, m.product_id AS music_id, count(*) AS weight,
       count(*) * (SELECT count(*) FROM dense) / b.fans / m.fans AS lift
FROM dense_likes b JOIN dense_likes m USING (customer_id)
WHERE b.domain = 'books' AND m.domain = 'music'
GROUP BY book_id, music_id, b.fans, m.fans
