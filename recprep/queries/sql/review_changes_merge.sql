SELECT domain, review_id, customer_id, product_id, star_rating, review_date, change_id
FROM changed_reviews
