SELECT customer_id, row_number() OVER (ORDER BY customer_id)::INT AS customer_id_index FROM bins
