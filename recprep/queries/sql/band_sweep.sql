WITH kept AS (
    SELECT book_min, music_min, customer_id, books_count, domain, product_id,
           count(DISTINCT product_id) FILTER (domain = 'books')
               OVER (PARTITION BY book_min, music_min) AS catalogue
    FROM (
        SELECT book_min, unnest([5, 9, 10, 15]) AS music_min
        FROM (SELECT unnest([5, 10, 12, 20]) AS book_min)
    )
    LEFT JOIN like_counts
        ON books_count BETWEEN book_min AND 55 AND music_count BETWEEN music_min AND 33
    LEFT JOIN likes USING (customer_id)
)
SELECT book_min, music_min, count(DISTINCT customer_id) AS users,
       count(*) FILTER (domain = 'books') AS total_books,
       count(*) FILTER (domain = 'music') AS total_music,
       count(DISTINCT product_id) FILTER (domain = 'books') AS distinct_books,
       count(DISTINCT product_id) FILTER (domain = 'music') AS distinct_music,
       coalesce(sum(least(books_count, catalogue - books_count)) FILTER (domain = 'books'), 0)
           ::BIGINT AS book_triplets
FROM kept
GROUP BY book_min, music_min
