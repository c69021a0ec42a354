SELECT domain, item AS node,
       coalesce(list(other_item ORDER BY other_item) FILTER (weight > 0), []) AS neighbors,
       fans AS counts, count(other_item)::INT AS neighbors_size
FROM dense_products LEFT JOIN neighbors USING (domain, item, fans)
GROUP BY domain, item, fans
