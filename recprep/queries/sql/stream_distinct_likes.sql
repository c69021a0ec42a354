SELECT customer_id, product_id FROM likes WHERE domain = 'books'
