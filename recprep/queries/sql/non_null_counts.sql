UNPIVOT (SELECT count(COLUMNS(*)) FROM book_reviews)
ON COLUMNS(*) INTO NAME column_name VALUE non_null
