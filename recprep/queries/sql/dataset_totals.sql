SELECT count(DISTINCT customer_id) AS users,
       count(*) FILTER (domain = 'books') AS total_books,
       count(*) FILTER (domain = 'music') AS total_music,
       count(DISTINCT product_id) FILTER (domain = 'books') AS distinct_books,
       count(DISTINCT product_id) FILTER (domain = 'music') AS distinct_music
FROM dense_likes
