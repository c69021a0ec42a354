"""Training examples: negatives per user, triplets, and the assembled training set."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrays_zip,
    col,
    count,
    count_if,
    inline,
    posexplode,
)

from recprep.config import VALIDATION_BIN, DatasetSpec, Domain
from recprep.functions.columns import collect_sorted_list
from recprep.functions.folds import hash_fold, like_split, subset_for_bin, user_bin
from recprep.functions.sampling import random_key, sample_negatives
from recprep.operators.indexing import (
    Dictionary,
    basket_entries,
    build_dictionary,
    column_dictionary,
    encode_users,
)
from recprep.operators.interactions import supports_like
from recprep.runtime import materialize, ensure_min_partitions

TRIPLET_SCHEMA = (
    "user int, positive int, negative_rank int, negative int, bin int, split int"
)


def get_catalogue_sizes(users: DataFrame, spec: DatasetSpec) -> dict[str, int]:
    """The number of indexed products of each item kind. Without gaps, it is the largest index."""
    largest = users.agg(
        *(F.max(array_max(d.indexes)).alias(d.item) for d in spec.domains)
    )
    return {item: size or 0 for item, size in largest.first().asDict().items()}


def sample_domain_negatives(domain: Domain, catalogue_size: int, seed: int) -> Column:
    """As many unliked indexes as ``customer_id`` has liked ones in the domain.

    "Unliked" includes products that the customer rated low.
    """
    key = random_key(domain.negatives, seed, "customer_id")
    return sample_negatives(col(domain.indexes), catalogue_size, key).alias(
        domain.negatives
    )


def draw_samples(
    users: DataFrame,
    sizes: Mapping[str, int],
    spec: DatasetSpec,
    carry: Sequence[str] = (),
) -> DataFrame:
    """The *samples*: each indexed user's positives and negatives in both domains, and their bin.

    To make triplets of a domain from them, ``carry`` that domain's ids along.
    """
    arrays = []
    for domain in spec.domains:
        arrays += [
            domain.indexes,
            sample_domain_negatives(domain, sizes[domain.item], spec.seed),
        ]
    return users.select("customer_id", "customer_id_index", *arrays, "bin", *carry)


def sample_one_domain(
    baskets: DataFrame, domain: Domain, spec: DatasetSpec
) -> tuple[DataFrame, Dictionary]:
    """Stored samples of one domain alone, ready for its triplets, and their dictionary."""
    dictionary = build_dictionary(basket_entries(baskets, [domain]))
    negatives = sample_domain_negatives(
        domain, dictionary.sizes[domain.item], spec.seed
    )
    users = encode_users(baskets, dictionary, [domain]).withColumn(
        "bin", user_bin(spec)
    )
    return ensure_min_partitions(materialize(users.select("*", negatives))), dictionary


def indexed_likes(reviews: DataFrame, domain: Domain) -> tuple[DataFrame, int]:
    """The distinct (customer_id, index) in one domain's reviews, and the number of products."""
    liked = reviews.filter(supports_like()).select("customer_id", "product_id")
    dictionary = column_dictionary(liked, "product_id", domain.item)
    likes = dictionary.attach(liked, domain.item, "product_id", "index").drop(
        "product_id"
    )
    return likes.distinct(), dictionary.sizes[domain.item]


def sample_all_customers(reviews: DataFrame, domain: Domain, seed: int) -> DataFrame:
    """Positives, negatives and ``negative_count`` of everybody with a like in one domain's reviews.

    The catalogue is all liked products. There are no bands, so a bulk account's row is as long
    as its basket; its task gets only that row's distinct indexes, and works in proportion to them.
    """
    likes, catalogue_size = indexed_likes(reviews, domain)
    return (
        likes.groupBy("customer_id")
        .agg(collect_sorted_list("index").alias(domain.indexes))
        .select("*", sample_domain_negatives(domain, catalogue_size, seed))
        .withColumn("negative_count", F.size(domain.negatives))
    )


def sample_schema(spec: DatasetSpec) -> str:
    """The layout of saved samples."""
    arrays = [f"{d.indexes} array<int>, {d.negatives} array<int>" for d in spec.domains]
    return ", ".join(
        ["customer_id string", "customer_id_index int", *arrays, "bin int"]
    )


def assign_positive_splits(
    users: DataFrame, domain: Domain, spec: DatasetSpec
) -> DataFrame:
    """One row per indexed user and ``positive``, with the ``split`` of that like.

    The split follows from the product's id. It is thus the one that the models use, and it stays
    when new products move the indexes.
    """
    like = inline(arrays_zip(domain.ids, domain.indexes)).alias(
        "product_id", "positive"
    )
    return users.select("*", like).withColumn("split", like_split(spec))


def make_triplets(
    samples: DataFrame,
    domain: Domain,
    spec: DatasetSpec,
    carry: Sequence[Column | str] = (),
) -> DataFrame:
    """Combine each of a user's positives with each of their negatives.

    All triplets of one positive share its split, so no like is both trained and tested on. Both
    arrays are free of repeats and bounded by the band, so this needs no shuffle.
    """
    return (
        assign_positive_splits(samples, domain, spec)
        .select("*", posexplode(domain.negatives).alias("place", "negative"))
        .select(
            col("customer_id_index").alias("user"),
            "positive",
            (col("place") + 1).alias("negative_rank"),
            "negative",
            "bin",
            "split",
            *carry,
        )
    )


def make_training_set(samples: DataFrame, spec: DatasetSpec) -> DataFrame:
    """The rows of :func:`attach_target` straight from the samples, without a join."""
    context = [
        subset_for_bin().alias("subset"),
        spec.target.indexes,
        spec.target.negatives,
    ]
    return make_triplets(samples, spec.source, spec, context)


def attach_target(
    triplets: DataFrame, samples: DataFrame, spec: DatasetSpec
) -> DataFrame:
    """The *training set*: source triplets with their subset and the user's target arrays."""
    target = samples.select(
        col("customer_id_index").alias("user"),
        spec.target.indexes,
        spec.target.negatives,
    )
    # Triplets compress so well that their files can look like the smaller side.
    return triplets.withColumn("subset", subset_for_bin()).join(
        target.hint("shuffle_hash"), "user"
    )


def training_schema(spec: DatasetSpec) -> str:
    """The layout of the saved training set."""
    arrays = f"{spec.target.indexes} array<int>, {spec.target.negatives} array<int>"
    return f"{TRIPLET_SCHEMA}, subset string, {arrays}"


def resplit_train_test(triplets: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Drop the validation users and give every other triplet a split of its own.

    A positive then occurs in several splits, so scores on such a split measure how well known
    likes beat new negatives, not how well unseen likes are found.
    """
    split = hash_fold("resplit", spec.seed, spec.splits, "user", "positive", "negative")
    return triplets.filter(col("bin") != VALIDATION_BIN).withColumn("split", split)


def count_triplets_per_split(triplets: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Per user and positive: the number of ``triplets``, and their ``split_counts``."""
    counts = [
        count_if(col("split") == split).cast("int") for split in range(spec.splits)
    ]
    return triplets.groupBy("user", "positive").agg(
        count("*").cast("int").alias("triplets"), array(*counts).alias("split_counts")
    )
