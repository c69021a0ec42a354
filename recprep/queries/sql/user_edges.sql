SELECT a.user_index AS src, b.user_index AS dst,
       count(*) FILTER (domain = 'books') AS book_weight,
       count(*) FILTER (domain = 'music') AS music_weight,
       count(*) AS weight
FROM dense_likes a JOIN dense_likes b USING (domain, item)
WHERE a.user_index < b.user_index
GROUP BY ALL
