SELECT domain, product_id, count(*) FILTER (is_old) AS likes_before,
       count(*) FILTER (NOT is_old) AS likes_after
FROM (SELECT *, true AS is_old FROM likes UNION ALL SELECT *, false FROM changed_likes)
GROUP BY domain, product_id
HAVING likes_before <> likes_after
