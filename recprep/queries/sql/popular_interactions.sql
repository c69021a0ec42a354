SELECT domain, customer_id, product_id, users FROM popular_likes
