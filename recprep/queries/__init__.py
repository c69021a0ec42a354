"""Ready-made analyses of a shop's tables, with the standard settings.

Every query is a function of a session and ``data_dir``, the folder that holds
``book_reviews.parquet``, ``music_reviews.parquet``, ``raw_reviews.parquet``,
``review_changes.parquet`` and ``domain_pairs.parquet``. Queries that run a job give it a new
folder inside the cluster's shared folder, and return rows read from what the job wrote.

Where plain SQL can say what a query returns, ``sql/<query>.sql`` does; see :mod:`.definitions`.
"""
