SELECT product_category, count(*) AS row_count, count(DISTINCT review_id) AS reviews,
       count(*) FILTER (star_rating > 3) AS positive_rows,
       count(*) FILTER (make_timestamp(epoch_us(loaded_at))::DATE - review_date > 7) AS late_rows,
       max(loaded_at) AS last_loaded_at
FROM raw_reviews
GROUP BY product_category
