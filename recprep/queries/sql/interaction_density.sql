SELECT product_category, count(*) AS interactions,
       count(DISTINCT customer_id) AS users, count(DISTINCT product_id) AS items,
       100 * interactions / (users * items) AS density_percent
FROM category_likes
GROUP BY product_category
