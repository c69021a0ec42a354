WITH cells AS (
    SELECT domain,
           unnest(['star_rating', 'helpful_votes', 'total_votes']) AS column_name,
           unnest([star_rating, helpful_votes, total_votes]) AS value
    FROM domains LEFT JOIN reviews USING (domain)
)
SELECT domain, column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS stddev,
       min(value) AS minimum, max(value) AS maximum
FROM cells
GROUP BY domain, column_name
