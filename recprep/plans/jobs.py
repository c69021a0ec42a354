"""One entry point that runs any batch job by name."""

import logging
from collections.abc import Callable
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from recprep.config import PRUNED, STANDARD
from recprep.operators.changes import get_latest_changes
from recprep.plans import category_pair, dataset, training_set
from recprep.plans.category_pair import PairPaths
from recprep.plans.live_samples import LiveSamples
from recprep.plans.settings import JobError, Settings
from recprep.plans.validation import validate_tables
from recprep.runtime import create_literal_df, run_concurrently
from recprep.sources.reviews import (
    CATEGORY_COLUMN,
    read_category,
    read_changes,
    read_reviews,
    read_store,
)
from recprep.sources.schemas import REQUEST_COLUMNS, require_columns
from recprep.sources.stages import SavedStage, is_write_complete, write_stage

log = logging.getLogger(__name__)

MAX_REQUESTS = 10_000

PAIR_REPORT_SCHEMA = (
    "pair_id bigint, status string, minimum_reviews int, maximum_reviews int, customers bigint, "
    "source_reviews bigint, target_reviews bigint, source_products bigint, target_products bigint"
)


def run_job(
    spark: SparkSession, job: str, settings: Settings | None = None, **overrides: Any
) -> Any:
    """Run one of :data:`JOBS`. Keyword arguments override the settings unless empty or zero."""
    if job not in JOBS:
        raise JobError(f"unknown job {job!r}; choose from {', '.join(JOBS)}")
    settings = (settings or Settings()).override(**overrides)
    settings.require("output_path")
    log.info("running job %s into %s", job, settings.output_path)
    return JOBS[job](spark, settings)


def _run_review(spark: SparkSession, settings: Settings) -> DataFrame:
    """Extract one category from the store into a domain folder."""
    settings.require("store_path", "category")
    return category_pair.extract_category(
        spark, settings.store_path, settings.category, settings.output_path
    )


def _get_pair_paths(settings: Settings) -> PairPaths:
    settings.require("source_domain", "target_domain")
    return PairPaths(
        settings.output_path, settings.source_domain, settings.target_domain
    )


def _run_cross_domain(spark: SparkSession, settings: Settings) -> PairPaths:
    """Save the reviews and dictionaries of the customers that two categories share."""
    paths = _get_pair_paths(settings)
    if settings.minimum_reviews > settings.maximum_reviews:
        raise JobError("minimum_reviews is above maximum_reviews")

    def load_reviews(category: str) -> DataFrame:
        if category in settings.inputs:
            return read_reviews(spark, settings.inputs[category])
        extract_path = category_pair.get_domain_path(settings.output_path, category)
        if is_write_complete(spark, extract_path):
            return read_reviews(spark, extract_path)
        settings.require("store_path")
        return read_category(spark, settings.store_path, category)

    category_pair.save_shared_reviews(
        load_reviews(paths.source),
        load_reviews(paths.target),
        paths,
        settings.minimum_reviews,
        settings.maximum_reviews,
    )
    return paths


def _run_graph(spark: SparkSession, settings: Settings) -> PairPaths:
    """Save the product edges, customer edges and samples of a saved category pair."""
    paths = _get_pair_paths(settings)
    category_pair.save_pair_graphs(spark, paths, settings.seed)
    return paths


def _run_pairs(spark: SparkSession, settings: Settings) -> DataFrame:
    """Extract every requested category once, then run cross_domain and graph for each pair."""
    settings.require("store_path", "requests_path")
    requests_df = spark.read.parquet(settings.requests_path)
    # Each row launches jobs, so the table is config-sized and safe to collect on the driver.
    require_columns(requests_df, REQUEST_COLUMNS, settings.requests_path)
    requests = requests_df.limit(MAX_REQUESTS + 1).collect()
    if len(requests) > MAX_REQUESTS:
        raise JobError(
            f"{settings.requests_path} asks for more than {MAX_REQUESTS} pairs"
        )
    requested = sorted(
        {name for row in requests for name in (row.source_domain, row.target_domain)}
    )
    categories = read_store(spark, settings.store_path).select(CATEGORY_COLUMN)
    available = {
        row[0]
        for row in categories.filter(col(CATEGORY_COLUMN).isin(requested))
        .distinct()
        .collect()
    }
    runs = [
        (request.pair_id, _build_request_settings(settings, request))
        for request in requests
    ]

    def is_valid_run(run: Settings) -> bool:
        domains = {run.source_domain, run.target_domain}
        return (
            run.minimum_reviews <= run.maximum_reviews and len(domains & available) == 2
        )

    categories_path = f"{settings.output_path}/categories"
    required = {
        c
        for _, run in runs
        if is_valid_run(run)
        for c in (run.source_domain, run.target_domain)
    }
    extracts = [
        replace(settings, output_path=categories_path, category=c)
        for c in sorted(required)
    ]
    run_concurrently(spark, lambda extract: run_job(spark, "review", extract), extracts)
    inputs = {
        category: category_pair.get_domain_path(categories_path, category)
        for category in required
    }

    def process_pair(pair_id: int, run: Settings) -> tuple:
        bounds = run.minimum_reviews, run.maximum_reviews
        if not is_valid_run(run):
            log.warning(
                "rejected pair %s: it needs ordered bounds and two stocked sides",
                pair_id,
            )
            return pair_id, "rejected", *bounds, None, None, None, None, None
        run_job(spark, "cross_domain", run, inputs=inputs)
        counts = category_pair.get_pair_counts(spark, run_job(spark, "graph", run))
        return pair_id, "done", *bounds, *counts.values()

    report_rows = run_concurrently(spark, lambda entry: process_pair(*entry), runs)
    report = create_literal_df(spark, report_rows, PAIR_REPORT_SCHEMA)
    return write_stage(report, f"{settings.output_path}/pair_report")


def _build_request_settings(base: Settings, request: Row) -> Settings:
    """Build settings with a per-request output path, since requests may share categories."""
    return replace(
        base,
        output_path=f"{base.output_path}/pair_{request.pair_id}",
        source_domain=request.source_domain,
        target_domain=request.target_domain,
    ).override(
        minimum_reviews=request.minimum_reviews, maximum_reviews=request.maximum_reviews
    )


def _run_validate(spark: SparkSession, settings: Settings) -> DataFrame:
    """Separate valid input rows from invalid and duplicate ones."""
    if not settings.inputs:
        raise JobError("the setting inputs is required")
    report = validate_tables(spark, settings.inputs, settings.output_path)
    return write_stage(report, f"{settings.output_path}/validation_report")


def _run_dataset(spark: SparkSession, settings: Settings) -> dataset.Dataset:
    """Save indexed users, samples and both item graphs."""
    spec = settings.dataset(STANDARD)
    return dataset.build_dataset(spark, settings.output_path, spec, settings.inputs)


def _run_item_graphs(spark: SparkSession, settings: Settings) -> dict[str, DataFrame]:
    """Rebuild and save both item graphs from the saved indexed users."""
    return dataset.build_item_graphs(
        spark, settings.output_path, settings.dataset(STANDARD)
    )


def _run_dense_users(
    spark: SparkSession, settings: Settings
) -> tuple[DataFrame, dict[str, int]]:
    """Save the users who are dense after popularity pruning, and report their totals."""
    return dataset.save_dense_users(
        spark,
        settings.output_path,
        settings.dataset(PRUNED),
        settings.inputs,
        settings.max_files,
    )


def _run_training_set(spark: SparkSession, settings: Settings) -> dict[str, SavedStage]:
    """Save the training set and its intermediate stages."""
    return training_set.build_training_set(
        spark,
        settings.output_path,
        settings.dataset(PRUNED),
        settings.inputs,
        settings.resume,
    )


def _run_holdout(spark: SparkSession, settings: Settings) -> dict[str, DataFrame]:
    """Split the saved training set into validation and train/test tables."""
    return training_set.export_holdout(
        spark, settings.output_path, settings.dataset(PRUNED)
    )


def _run_resplit(spark: SparkSession, settings: Settings) -> DataFrame:
    """Save the train/test subset of the saved training set with a new split per triplet."""
    return training_set.export_resplit(
        spark, settings.output_path, settings.dataset(PRUNED)
    )


def _run_report(spark: SparkSession, settings: Settings) -> DataFrame:
    """Report the coverage, density and graph degrees of a saved dataset."""
    report = dataset.report_dataset(
        spark, settings.output_path, settings.dataset(STANDARD)
    )
    return write_stage(report, f"{settings.output_path}/dataset_report")


def _run_live_samples(spark: SparkSession, settings: Settings) -> LiveSamples:
    """Save dense users, dictionaries and samples as tables that support incremental refresh."""
    spec = settings.dataset(STANDARD)
    live_samples = LiveSamples(spark, settings.output_path, spec)
    live_samples.create(
        dataset.read_inputs(spark, settings.output_path, spec, settings.inputs)
    )
    return live_samples


def _run_refresh(spark: SparkSession, settings: Settings) -> LiveSamples:
    """Incrementally refresh saved live samples from a change log of the inputs."""
    settings.require("changes_path")
    spec = settings.dataset(STANDARD)
    live_samples = LiveSamples(spark, settings.output_path, spec)
    reviews = dataset.read_inputs(
        spark, settings.output_path, spec, settings.inputs, "review_id"
    )
    live_samples.refresh(
        reviews,
        get_latest_changes(read_changes(spark, settings.changes_path), spec.domains),
    )
    return live_samples


JOBS: dict[str, Callable[[SparkSession, Settings], Any]] = {
    "review": _run_review,
    "cross_domain": _run_cross_domain,
    "graph": _run_graph,
    "pairs": _run_pairs,
    "validate": _run_validate,
    "dataset": _run_dataset,
    "item_graphs": _run_item_graphs,
    "dense_users": _run_dense_users,
    "training_set": _run_training_set,
    "holdout": _run_holdout,
    "resplit": _run_resplit,
    "report": _run_report,
    "live_samples": _run_live_samples,
    "refresh": _run_refresh,
}
