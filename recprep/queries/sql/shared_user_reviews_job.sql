SELECT product_category, review_id, customer_id, product_id, star_rating,
       customer_id_index, product_id_index
FROM shared_reviews
