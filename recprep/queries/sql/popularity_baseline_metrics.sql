WITH music AS (FROM dense_likes WHERE domain = 'music'),
lists AS (
    SELECT folds.bin, item,
           row_number() OVER (PARTITION BY folds.bin ORDER BY count(*) DESC, item) AS rank
    FROM (SELECT DISTINCT bin FROM dense) folds JOIN music ON music.bin <> folds.bin
    GROUP BY folds.bin, item
    QUALIFY rank <= 10
),
served AS (
    SELECT bin, music_count, count(rank) AS hits, coalesce(sum(1 / log2(rank + 1)), 0) AS gain,
           list_sum([1 / log2(r + 1) FOR r IN generate_series(1, least(10, music_count))]) AS ideal
    FROM music LEFT JOIN lists USING (bin, item)
    GROUP BY bin, customer_id, music_count
)
SELECT bin, avg(hits / 10) AS precision_at_10, avg(hits / music_count) AS recall_at_10,
       avg(gain / ideal) AS ndcg_at_10
FROM served
GROUP BY bin
