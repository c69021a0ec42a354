SELECT domain, customer_id, product_id FROM likes
