SELECT domain, customer_id, product_id, star_rating FROM reviews
