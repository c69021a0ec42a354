SELECT *, count(*) OVER (PARTITION BY domain, product_id) AS users FROM likes
