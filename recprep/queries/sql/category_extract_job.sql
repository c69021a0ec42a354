SELECT * EXCLUDE (product_category)
FROM raw_reviews
WHERE product_category = 'Digital_Music_Purchase'
