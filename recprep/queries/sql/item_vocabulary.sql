SELECT domain, product_id, item AS product_index FROM dense_products
