WITH sizes AS (
    SELECT if(bin = 0, 'validation', 'train_test') AS subset,
           sum(triplets)::BIGINT AS examples, count(*) FILTER (triplets > 0) AS users
    FROM pruned_triplet_counts JOIN bins USING (customer_id)
    GROUP BY ALL
)
SELECT subset,
       unnest(['user', 'bin', 'positive', 'negative', 'split', 'music_id_indexes',
               'negative_music']) AS column_name,
       coalesce(examples, 0) AS non_null, coalesce(users, 0) AS users
FROM (VALUES ('validation'), ('train_test')) subsets (subset) LEFT JOIN sizes USING (subset)
