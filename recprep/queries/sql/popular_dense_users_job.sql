SELECT customer_id,
       list(product_id ORDER BY product_id) FILTER (domain = 'books') AS book_ids,
       list(product_id ORDER BY product_id) FILTER (domain = 'music') AS music_ids,
       books_count, music_count
FROM pruned_likes
GROUP BY ALL
