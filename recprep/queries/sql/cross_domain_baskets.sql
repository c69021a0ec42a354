WITH baskets AS (
    SELECT domain, customer_id, list_sort(list_distinct(list(product_id))) AS ids
    FROM reviews
    WHERE star_rating > 3
    GROUP BY ALL
)
SELECT customer_id, b.ids AS book_ids, m.ids AS music_ids,
       len(b.ids)::INT AS books_count, len(m.ids)::INT AS music_count
FROM baskets b JOIN baskets m USING (customer_id)
WHERE b.domain = 'books' AND m.domain = 'music'
