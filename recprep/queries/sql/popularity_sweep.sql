WITH settings (book_threshold, music_threshold) AS (
    VALUES (1, 1), (10, 8), (25, 20), (50, 40), (100, 80), (200, 160)
),
kept AS (
    FROM settings
    JOIN (SELECT *, count(*) OVER (PARTITION BY domain, product_id) AS fans FROM likes)
        ON fans >= if(domain = 'books', book_threshold, music_threshold)
    WINDOW own AS (PARTITION BY book_threshold, customer_id)
    QUALIFY count(*) FILTER (domain = 'books') OVER own BETWEEN 10 AND 55
        AND count(*) FILTER (domain = 'music') OVER own BETWEEN 10 AND 33
)
SELECT book_threshold, music_threshold, count(DISTINCT customer_id) AS users,
       count(*) FILTER (domain = 'books') AS total_books,
       count(*) FILTER (domain = 'music') AS total_music,
       count(DISTINCT product_id) FILTER (domain = 'books') AS distinct_books,
       count(DISTINCT product_id) FILTER (domain = 'music') AS distinct_music
FROM settings LEFT JOIN kept USING (book_threshold, music_threshold)
GROUP BY book_threshold, music_threshold
