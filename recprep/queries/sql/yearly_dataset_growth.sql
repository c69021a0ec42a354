WITH dated AS (
    SELECT domain, customer_id, year(min(review_date))::INT AS since
    FROM like_reviews
    WHERE review_date IS NOT NULL
    GROUP BY domain, customer_id, product_id
),
states AS (
    SELECT review_year,
           count(*) FILTER (domain = 'books') AS books,
           count(*) FILTER (domain = 'music') AS music,
           books BETWEEN 12 AND 55 AND music BETWEEN 9 AND 33 AS is_dense,
           count(*) FILTER (domain = 'books' AND since < review_year) BETWEEN 12 AND 55
           AND count(*) FILTER (domain = 'music' AND since < review_year) BETWEEN 9 AND 33
               AS was_dense
    FROM (SELECT DISTINCT since AS review_year FROM dated) JOIN dated ON since <= review_year
    GROUP BY review_year, customer_id
)
SELECT review_year, count(*) FILTER (is_dense) AS users,
       count(*) FILTER (is_dense AND NOT was_dense) AS entered,
       count(*) FILTER (was_dense AND NOT is_dense) AS outgrown,
       sum(if(is_dense, books, 0))::BIGINT AS total_books,
       sum(if(is_dense, music, 0))::BIGINT AS total_music
FROM states
GROUP BY review_year
