-- The terms that the definitions in this folder share.
WITH RECURSIVE
domains (domain, kind) AS (VALUES ('books', 'book'), ('music', 'music')),

reviews AS (
    SELECT 'books' AS domain, * FROM book_reviews
    UNION ALL
    SELECT 'music', * FROM music_reviews
),

like_reviews AS (
    FROM reviews WHERE star_rating > 3 AND customer_id IS NOT NULL AND product_id IS NOT NULL
),

likes AS (SELECT DISTINCT domain, customer_id, product_id FROM like_reviews),

like_counts AS (
    SELECT customer_id,
           count(*) FILTER (domain = 'books')::INT AS books_count,
           count(*) FILTER (domain = 'music')::INT AS music_count
    FROM likes
    GROUP BY customer_id
),

bins AS (
    SELECT customer_id, (('0x' || md5('bin|1|' || customer_id)[:15])::BIGINT % 10)::INT AS bin
    FROM (SELECT customer_id FROM reviews UNION SELECT customer_id FROM raw_reviews)
    WHERE customer_id IS NOT NULL
),

dense AS (
    SELECT *, row_number() OVER (ORDER BY customer_id)::INT AS user_index
    FROM like_counts JOIN bins USING (customer_id)
    WHERE books_count BETWEEN 12 AND 55 AND music_count BETWEEN 9 AND 33
),

dense_likes AS (
    SELECT *,
           dense_rank() OVER (PARTITION BY domain ORDER BY product_id)::INT AS item,
           count(*) OVER (PARTITION BY domain, product_id) AS fans
    FROM likes JOIN dense USING (customer_id) JOIN domains USING (domain)
),

dense_products AS (SELECT DISTINCT domain, kind, product_id, item, fans FROM dense_likes),

-- Products that share a dense user, in both directions.
neighbors AS (
    SELECT domain, a.product_id, a.item, a.fans,
           b.product_id AS other_id, b.item AS other_item, b.fans AS other_fans, count(*) AS weight
    FROM dense_likes a JOIN dense_likes b USING (domain, customer_id)
    WHERE a.item <> b.item
    GROUP BY ALL
),

popular_likes AS (
    SELECT *, count(*) OVER (PARTITION BY domain, product_id) AS users
    FROM likes
    QUALIFY users >= if(domain = 'books', 100, 80)
),

pruned AS (
    SELECT customer_id,
           count(*) FILTER (domain = 'books')::INT AS books_count,
           count(*) FILTER (domain = 'music')::INT AS music_count
    FROM popular_likes
    GROUP BY customer_id
    HAVING books_count BETWEEN 10 AND 55 AND music_count BETWEEN 10 AND 33
),

pruned_likes AS (FROM popular_likes JOIN pruned USING (customer_id)),

pruned_triplet_counts AS (
    SELECT customer_id, books_count * least(books_count, (
        SELECT count(DISTINCT product_id) FROM pruned_likes WHERE domain = 'books'
    ) - books_count) AS triplets
    FROM pruned
),

category_likes AS (
    SELECT DISTINCT product_category, customer_id, product_id
    FROM raw_reviews
    WHERE star_rating > 3 AND customer_id IS NOT NULL AND product_id IS NOT NULL
),

sides (side, product_category) AS (
    VALUES ('source', 'Digital_Music_Purchase'), ('target', 'Digital_Video_Download')
),

shared_customers AS (
    SELECT customer_id, row_number() OVER (ORDER BY customer_id)::INT AS customer_id_index
    FROM raw_reviews JOIN sides USING (product_category)
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
    HAVING count(*) FILTER (side = 'source') BETWEEN 3 AND 50
       AND count(*) FILTER (side = 'target') BETWEEN 3 AND 50
),

shared_reviews AS (
    SELECT *, CASE WHEN product_id IS NOT NULL THEN
        dense_rank() OVER (PARTITION BY side ORDER BY product_id NULLS LAST)::INT
    END AS product_id_index
    FROM raw_reviews JOIN sides USING (product_category) JOIN shared_customers USING (customer_id)
),

winning_changes AS (
    SELECT product_category AS domain, *
    FROM review_changes
    WHERE product_category IN ('books', 'music')
    QUALIFY row_number() OVER (PARTITION BY product_category, review_id ORDER BY change_id DESC) = 1
),

changed_reviews AS (
    SELECT domain, review_id, customer_id, product_id, star_rating, review_date, change_id
    FROM winning_changes
    WHERE change_type <> 'delete'
    UNION ALL
    SELECT domain, review_id, customer_id, product_id, star_rating, review_date, NULL
    FROM reviews ANTI JOIN winning_changes USING (domain, review_id)
),

changed_likes AS (
    SELECT DISTINCT domain, customer_id, product_id
    FROM changed_reviews
    WHERE star_rating > 3 AND customer_id IS NOT NULL AND product_id IS NOT NULL
),

changed_dense_likes AS (
    FROM changed_likes JOIN domains USING (domain)
    WINDOW own AS (PARTITION BY customer_id)
    QUALIFY count(*) FILTER (domain = 'books') OVER own BETWEEN 12 AND 55
        AND count(*) FILTER (domain = 'music') OVER own BETWEEN 9 AND 33
)
