WITH links AS (
    SELECT customer_id, kind, product_id, 1 / sqrt((books_count + music_count) * fans) AS weight
    FROM dense_likes
),
layer_0 AS (
    SELECT kind, product_id, stars,
           coalesce(avg((star_rating = stars)::INT) FILTER (star_rating BETWEEN 1 AND 5), 0) AS x
    FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS stars FROM dense_products)
    JOIN reviews USING (domain, product_id)
    GROUP BY ALL
),
layer_1 AS (
    SELECT customer_id, stars, sum(weight * x) AS x
    FROM layer_0 JOIN links USING (kind, product_id) GROUP BY ALL
),
layer_2 AS (
    SELECT kind, product_id, stars, sum(weight * x) AS x
    FROM layer_1 JOIN links USING (customer_id) GROUP BY ALL
),
layer_3 AS (
    SELECT customer_id, stars, sum(weight * x) AS x
    FROM layer_2 JOIN links USING (kind, product_id) GROUP BY ALL
)
SELECT kind, product_id AS node_id,
       sum(x) FILTER (stars = 1) / 4 AS star_1, sum(x) FILTER (stars = 2) / 4 AS star_2,
       sum(x) FILTER (stars = 3) / 4 AS star_3, sum(x) FILTER (stars = 4) / 4 AS star_4,
       sum(x) FILTER (stars = 5) / 4 AS star_5
FROM (
    FROM layer_0 UNION ALL SELECT 'customer', * FROM layer_1
    UNION ALL FROM layer_2 UNION ALL SELECT 'customer', * FROM layer_3
)
GROUP BY kind, product_id
