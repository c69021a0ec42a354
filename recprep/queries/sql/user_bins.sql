SELECT customer_id, bin FROM bins SEMI JOIN raw_reviews USING (customer_id)
