SELECT domain, customer_id, product_id, count(*) AS reviews
FROM reviews
WHERE star_rating > 3
GROUP BY ALL
