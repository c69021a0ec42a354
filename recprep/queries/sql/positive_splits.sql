SELECT user_index AS "user", bin, item AS positive,
       (('0x' || md5('split|1|' || customer_id || '|' || product_id)[:15])::BIGINT % 10)::INT AS split
FROM dense_likes
WHERE domain = 'books'
