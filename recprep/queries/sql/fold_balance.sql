WITH marked AS (
    SELECT *, count(DISTINCT bin) OVER (PARTITION BY domain, item) = 1 AS cold FROM dense_likes
)
SELECT domain, bin, count(DISTINCT customer_id) AS users, count(item) AS likes,
       count(DISTINCT item) AS items, count(DISTINCT item) FILTER (cold) AS cold_items,
       count(item) FILTER (cold) AS cold_likes
FROM (SELECT domain, unnest(range(10))::INT AS bin FROM domains)
LEFT JOIN marked USING (domain, bin)
GROUP BY domain, bin
