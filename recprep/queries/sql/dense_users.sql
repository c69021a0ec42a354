SELECT customer_id, books_count, music_count FROM dense
