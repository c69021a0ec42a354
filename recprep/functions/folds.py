"""Deterministic fold assignment by seed and id, independent of row order and partitioning.

``rand(seed)`` can give a row a different value after repartitioning or a task retry. Hashing the
row's ids is stable, and MD5 lets other tools reproduce the same folds.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, conv, lit, md5, substring, when

from recprep.config import VALIDATION_BIN, DatasetSpec

VALIDATION = "validation"
TRAIN_TEST = "train_test"


def hash_fold(namespace: str, seed: int, num_folds: int, *key_cols: str) -> Column:
    """Return the first 15 hex digits of the MD5 of ``namespace|seed|key|...`` modulo ``num_folds``.

    Different namespaces produce independent fold assignments.
    """
    hash_input = concat_ws(
        "|", lit(f"{namespace}|{seed}"), *(col(k).cast("string") for k in key_cols)
    )
    hash_value = conv(substring(md5(hash_input), 1, 15), 16, 10).cast("long")
    return (hash_value % num_folds).cast("int")


def user_bin(spec: DatasetSpec) -> Column:
    """Assign a bin by ``customer_id``. Adding customers does not change existing assignments."""
    return hash_fold("bin", spec.seed, spec.bins, "customer_id")


def like_split(spec: DatasetSpec) -> Column:
    """Assign each like to a split by (customer_id, product_id)."""
    return hash_fold("split", spec.seed, spec.splits, "customer_id", "product_id")


def subset_for_bin() -> Column:
    """Map a row's ``bin`` to the validation or train/test subset."""
    return when(col("bin") == VALIDATION_BIN, VALIDATION).otherwise(TRAIN_TEST)
