SELECT product_category, date_trunc('week', review_date)::DATE AS week_start, count(*) AS reviews,
       count(*) FILTER (star_rating > 3) AS positives, avg(star_rating) AS mean_rating
FROM (SELECT DISTINCT product_category, review_id, review_date, star_rating FROM raw_reviews)
WHERE review_date IS NOT NULL
GROUP BY ALL
