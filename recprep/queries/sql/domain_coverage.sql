SELECT domain,
       count(DISTINCT customer_id) FILTER (user_index > 0) AS users_count,
       count(DISTINCT product_id) FILTER (user_index > 0) AS items_count,
       users_count / nullif(count(DISTINCT customer_id), 0) AS user_share,
       items_count / nullif(count(DISTINCT product_id), 0) AS item_share
FROM domains LEFT JOIN likes USING (domain) LEFT JOIN dense USING (customer_id)
GROUP BY domain
