SELECT domain, product_id,
       row_number() OVER (
           PARTITION BY domain, product_id ORDER BY jaccard DESC, weight DESC, other_id
       )::INT AS rank,
       other_id AS similar_id, weight AS shared_users, jaccard
FROM (SELECT *, weight / (fans + other_fans - weight) AS jaccard FROM neighbors)
QUALIFY rank <= 10
