SELECT a.product_id AS src, b.product_id AS dst, count(*) AS weight
FROM likes a JOIN likes b USING (domain, customer_id) JOIN like_counts USING (customer_id)
WHERE domain = 'music' AND music_count BETWEEN 9 AND 33 AND a.product_id < b.product_id
GROUP BY ALL
