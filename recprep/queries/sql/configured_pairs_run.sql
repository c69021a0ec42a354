WITH requests AS (
    SELECT pair_id, source_domain, target_domain,
           coalesce(nullif(minimum_reviews, 0), 3) AS low,
           coalesce(nullif(maximum_reviews, 0), 50) AS high
    FROM domain_pairs
),
candidates AS (
    SELECT *, product_category = source_domain AS is_source
    FROM requests JOIN raw_reviews ON product_category IN (source_domain, target_domain)
    WHERE low <= high
),
marked AS (
    SELECT *,
           customer_id IS NOT NULL
           AND count(*) FILTER (is_source) OVER own BETWEEN greatest(low, 1) AND high
           AND count(*) FILTER (NOT is_source) OVER own BETWEEN greatest(low, 1) AND high AS kept
    FROM candidates
    WINDOW own AS (PARTITION BY pair_id, customer_id)
),
sizes AS (
    SELECT pair_id,
           count(DISTINCT customer_id) FILTER (kept) AS customers,
           count(*) FILTER (kept AND is_source) AS source_reviews,
           count(*) FILTER (kept AND NOT is_source) AS target_reviews,
           count(DISTINCT product_id) FILTER (kept AND is_source) AS source_products,
           count(DISTINCT product_id) FILTER (kept AND NOT is_source) AS target_products
    FROM marked
    GROUP BY pair_id
    HAVING count(DISTINCT product_category) = 2
)
SELECT pair_id, if(customers IS NULL, 'rejected', 'done') AS status,
       low AS minimum_reviews, high AS maximum_reviews, sizes.* EXCLUDE (pair_id)
FROM requests LEFT JOIN sizes USING (pair_id)
