WITH delivered AS (
    SELECT 'book_reviews' AS table_name, * FROM book_reviews
    UNION ALL SELECT 'music_reviews', * FROM music_reviews
    UNION ALL SELECT 'raw_reviews', * EXCLUDE (product_category) FROM raw_reviews
),
inspected AS (
    SELECT *, CASE
        WHEN coalesce(customer_id, '') = '' THEN 'missing_customer'
        WHEN coalesce(product_id, '') = '' THEN 'missing_product'
        WHEN star_rating IS NULL THEN 'missing_rating'
        WHEN star_rating NOT BETWEEN 1 AND 5 THEN 'bad_rating'
    END AS defect
    FROM delivered
),
judged AS (
    SELECT table_name, coalesce(defect, if(row_number() OVER own = 1, 'ok', 'repeat')) AS outcome
    FROM inspected
    WINDOW own AS (PARTITION BY table_name, defect, review_id ORDER BY loaded_at)
)
SELECT table_name, outcome, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY table_name) AS share
FROM judged
GROUP BY table_name, outcome
