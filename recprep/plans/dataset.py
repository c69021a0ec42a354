"""Dataset job that builds indexed users, samples and item graphs from two domains' reviews."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import shiftright

from recprep.config import PRUNED, STANDARD, DatasetSpec, Domain
from recprep.operators.baskets import explode_baskets, basket_schema, dense_baskets
from recprep.operators.cooccurrence import item_graph
from recprep.operators.indexing import (
    basket_entries,
    build_dictionary,
    index_and_bin,
    indexed_schema,
)
from recprep.operators.statistics import (
    QUARTILES,
    dataset_totals,
    interaction_density,
    summarize,
    fill_missing_groups,
)
from recprep.operators.training import draw_samples
from recprep.runtime import materialize, run_concurrently, ensure_min_partitions
from recprep.sources.reviews import read_domains, union_with_label
from recprep.sources.stages import read_stage, write_stage

log = logging.getLogger(__name__)

# Output folders under the base path. Training code depends on these names.
DENSE_USERS_FOLDER = "dense_reviews"
INDEXED_USERS_FOLDER = "indexed_and_binned_reviews"
SAMPLES_FOLDER = "binned_reviews"

GRAPH_SCHEMA = "node int, neighbors array<int>, counts bigint, neighbors_size int"


@dataclass(frozen=True)
class Dataset:
    """DataFrames backed by a completed dataset's output folders; ``graphs`` is keyed by domain name."""

    users: DataFrame
    samples: DataFrame
    graphs: dict[str, DataFrame]


def graph_folder(domain: Domain) -> str:
    return f"{domain.name}_graph"


def read_inputs(
    spark: SparkSession,
    base_path: str,
    spec: DatasetSpec,
    input_paths: Mapping[str, str] | None,
    *extra_cols: str,
) -> DataFrame:
    """Read each domain from ``<base_path>/<domain>``, unless ``input_paths`` overrides its path."""
    paths = {
        d.name: (input_paths or {}).get(d.name, f"{base_path}/{d.name}")
        for d in spec.domains
    }
    return read_domains(spark, paths, extra_cols)


def save_indexed_users(
    reviews: DataFrame, base_path: str, spec: DatasetSpec
) -> tuple[DataFrame, Mapping[str, int]]:
    """Select, index, bin and save the dense users. Also returns the number of IDs of each kind."""
    users, dictionary = index_and_bin(
        materialize(dense_baskets(reviews, spec.domains)), spec
    )
    return write_stage(users, f"{base_path}/{INDEXED_USERS_FOLDER}"), dictionary.sizes


def save_vocabularies(
    baskets: DataFrame, base_path: str, spec: DatasetSpec
) -> dict[str, DataFrame]:
    """Save the (product_id, product_index) mapping for the baskets, one folder per domain."""
    dictionary = build_dictionary(
        basket_entries(baskets, spec.domains, customers=False)
    )

    def save_vocabulary(domain: Domain) -> tuple[str, DataFrame]:
        vocabulary = dictionary.of(domain.item, "product_id", "product_index")
        return domain.name, write_stage(
            vocabulary, f"{base_path}/{domain.name}_product_ids"
        )

    return dict(run_concurrently(baskets.sparkSession, save_vocabulary, spec.domains))


def build_item_graphs(
    spark: SparkSession, base_path: str, spec: DatasetSpec = STANDARD
) -> dict[str, DataFrame]:
    """Build and save each domain's co-occurrence graph from the saved indexed users.

    All users are included, even held-out users.
    """
    users = ensure_min_partitions(
        read_stage(spark, f"{base_path}/{INDEXED_USERS_FOLDER}", indexed_schema(spec))
    )

    def save_graph(domain: Domain) -> tuple[str, DataFrame]:
        graph = item_graph(users, domain.indexes)
        return domain.name, write_stage(graph, f"{base_path}/{graph_folder(domain)}")

    return dict(run_concurrently(spark, save_graph, spec.domains))


def build_dataset(
    spark: SparkSession,
    base_path: str,
    spec: DatasetSpec = STANDARD,
    input_paths: Mapping[str, str] | None = None,
) -> Dataset:
    """Write the indexed users, their samples and both item graphs under ``base_path``.

    Only the indexed users are built from the reviews; the other three outputs are derived from
    the saved users. The job is idempotent: a rerun writes the same rows.
    """
    users, sizes = save_indexed_users(
        read_inputs(spark, base_path, spec, input_paths), base_path, spec
    )
    samples = write_stage(
        draw_samples(users, sizes, spec), f"{base_path}/{SAMPLES_FOLDER}"
    )
    return Dataset(users, samples, build_item_graphs(spark, base_path, spec))


def report_dataset(
    spark: SparkSession, base_path: str, spec: DatasetSpec = STANDARD
) -> DataFrame:
    """Report a saved dataset's size, interaction density and graph degree statistics per domain."""
    users = read_stage(
        spark, f"{base_path}/{INDEXED_USERS_FOLDER}", basket_schema(spec.domains)
    )
    graphs = {
        domain.name: read_stage(
            spark, f"{base_path}/{graph_folder(domain)}", GRAPH_SCHEMA
        )
        for domain in spec.domains
    }
    density_stats = interaction_density(
        explode_baskets(users, spec.domains)
    ).withColumnsRenamed(
        {"users": "users_count", "items": "items_count", "interactions": "likes"}
    )
    edge_count = shiftright(F.sum("neighbors_size"), 1)
    degree_stats = summarize(
        union_with_label(graphs), ["neighbors_size"], by=["domain"], edges=edge_count
    )
    count_cols = ["users_count", "items_count", "likes"]
    report = density_stats.join(degree_stats.hint("merge"), "domain", "full")
    return fill_missing_groups(
        report, {"domain": list(graphs)}, zero=[*count_cols, "edges"]
    ).select(
        "domain",
        *count_cols,
        "density_percent",
        "edges",
        *("mean", "stddev", "minimum", *QUARTILES, "maximum"),
    )


def save_dense_users(
    spark: SparkSession,
    base_path: str,
    spec: DatasetSpec = PRUNED,
    input_paths: Mapping[str, str] | None = None,
    max_files: int | None = None,
) -> tuple[DataFrame, dict[str, int]]:
    """Save the dense users with their baskets, and report totals for the saved data."""
    baskets = dense_baskets(
        read_inputs(spark, base_path, spec, input_paths), spec.domains
    )
    saved_baskets = write_stage(baskets, f"{base_path}/{DENSE_USERS_FOLDER}", max_files)
    totals = dataset_totals(saved_baskets, spec.domains).first().asDict()
    log.info("saved dense users under %s: %s", base_path, totals)
    return saved_baskets, totals
