WITH edges AS (SELECT item, other_item FROM neighbors WHERE domain = 'music'),
closed AS (
    SELECT a.item, count(*) AS triangles
    FROM edges a
    JOIN edges b ON a.item = b.item AND a.other_item < b.other_item
    JOIN edges c ON c.item = a.other_item AND c.other_item = b.other_item
    GROUP BY a.item
)
SELECT product_id, degree, triangles, triangles / (degree * (degree - 1) / 2) AS clustering
FROM dense_products
JOIN (SELECT item, count(*) AS degree FROM edges GROUP BY item) USING (item)
JOIN closed USING (item)
WHERE domain = 'music'
