SELECT customer_id, user_index AS customer_id_index, books_count, music_count,
       list(product_id ORDER BY product_id) FILTER (domain = 'books') AS book_ids,
       list(item ORDER BY item) FILTER (domain = 'books') AS book_id_indexes,
       list(product_id ORDER BY product_id) FILTER (domain = 'music') AS music_ids,
       list(item ORDER BY item) FILTER (domain = 'music') AS music_id_indexes,
       bin
FROM dense_likes
GROUP BY ALL
