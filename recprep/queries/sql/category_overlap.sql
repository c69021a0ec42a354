WITH visits AS (
    SELECT product_category, customer_id, count(*) BETWEEN 3 AND 50 AS banded,
           count(*) OVER (PARTITION BY product_category) AS audience
    FROM raw_reviews
    WHERE customer_id IS NOT NULL
    GROUP BY product_category, customer_id
)
SELECT a.product_category AS category_a, b.product_category AS category_b,
       count(*) AS shared_users, count(*) FILTER (a.banded AND b.banded) AS banded_users,
       count(*) / (a.audience + b.audience - count(*)) AS jaccard
FROM visits a JOIN visits b USING (customer_id)
WHERE a.product_category < b.product_category
GROUP BY category_a, category_b, a.audience, b.audience
