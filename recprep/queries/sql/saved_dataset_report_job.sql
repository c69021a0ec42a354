WITH coverage AS (
    SELECT domain, count(DISTINCT customer_id) AS users_count,
           count(DISTINCT product_id) AS items_count, count(product_id) AS likes
    FROM domains LEFT JOIN pruned_likes USING (domain)
    GROUP BY domain
),
degrees AS (
    SELECT domain, (count(DISTINCT b.product_id) - 1)::INT AS degree
    FROM pruned_likes a JOIN pruned_likes b USING (domain, customer_id)
    GROUP BY domain, a.product_id
)
SELECT domain, users_count, items_count, coverage.likes,
       100 * coverage.likes / nullif(users_count * items_count, 0) AS density_percent,
       coalesce(sum(degree) // 2, 0)::BIGINT AS edges,
       avg(degree) AS mean, stddev_samp(degree) AS stddev, min(degree) AS minimum,
       quantile_disc(degree, 0.25) AS q25, quantile_disc(degree, 0.5) AS q50,
       quantile_disc(degree, 0.75) AS q75, max(degree) AS maximum
FROM coverage LEFT JOIN degrees USING (domain)
GROUP BY domain, users_count, items_count, coverage.likes
