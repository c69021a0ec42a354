"""Tests for the category store, its jobs, job settings and the CLI."""

import json
from pathlib import Path

import pytest

from recprep.__main__ import main
from recprep.plans.jobs import run_job
from recprep.plans.settings import JobError, Settings
from recprep.plans.validation import validate_tables
from recprep.queries import tables
from recprep.queries.tables import SOURCE_CATEGORY, TARGET_CATEGORY
from recprep.runtime import create_literal_df
from recprep.sources.files import encode_folder_name
from recprep.sources.reviews import write_store
from recprep.sources.schemas import RATING_SCHEMA, SchemaError
from tests.shop import EDGE_CASE_CATEGORIES
from tests.support import TINY_SPEC


def list_entry_names(path) -> set[str]:
    return {entry.name for entry in Path(path).iterdir()}


def test_requested_pairs_share_one_extract_per_category(spark, tmp_path):
    reviews = [("a", "b", 5, category) for category in "WXYZ"]
    store_df = create_literal_df(
        spark, reviews, f"{RATING_SCHEMA}, product_category string"
    )
    write_store(store_df, f"{tmp_path}/store")
    base_schema = (
        "pair_id long, source_domain string, target_domain string, minimum_reviews int"
    )
    pairs = [(1, "X", "Y", 1, 0), (2, "Z", "X", 1, 0), (3, "W", "unknown", 1, 0)]
    create_literal_df(
        spark, pairs, f"{base_schema}, maximum_reviews int"
    ).write.parquet(f"{tmp_path}/pairs")
    paths = {"store_path": f"{tmp_path}/store", "requests_path": f"{tmp_path}/pairs"}
    run_job(spark, "pairs", output_path=f"{tmp_path}/out", **paths)
    assert list_entry_names(tmp_path / "out") == {
        "categories",
        "pair_1",
        "pair_2",
        "pair_report",
    }
    assert list_entry_names(tmp_path / "out/categories") == set("XYZ")
    assert list_entry_names(tmp_path / "out/pair_2") == {"ZX"}


def test_folder_name_encoding_prevents_path_traversal_and_collisions():
    unsafe_categories = [
        *EDGE_CASE_CATEGORIES,
        ".",
        "..",
        "/",
        "%",
        "%2E",
        "{a,b}",
        "s3:x",
    ]
    encoded_names = [encode_folder_name(category) for category in unsafe_categories]
    assert len(set(encoded_names)) == len(unsafe_categories)
    assert not any(
        name[0] in "._" or set(name) & set("/*{}:=") for name in encoded_names
    )
    assert encode_folder_name("Games_&_Puzzles 2") == "Games_&_Puzzles 2"


def test_extract_overwrites_only_its_category_folder(spark, folder, tmp_path):
    settings = Settings(str(tmp_path), store_path=tables.path(folder, "raw_reviews"))
    initial_count = run_job(spark, "review", settings, category="007").count()
    run_job(spark, "review", settings, category="..")
    assert run_job(spark, "review", settings, category="007").count() == initial_count
    assert list_entry_names(tmp_path) == {"007", "%2E."}


@pytest.mark.parametrize(
    "job, arguments, complaint",
    [
        ("train", {}, "unknown job 'train'"),
        ("validate", {}, "inputs is required"),
        ("review", {"store_path": "store"}, "category is required"),
        ("graph", {"source_domain": "a"}, "target_domain is required"),
        ("graph", {"source_domain": "a", "target_domain": "a"}, "both 'a'"),
        (
            "cross_domain",
            {"source_domain": "a", "target_domain": "b", "minimum_reviews": 51},
            "above maximum_reviews",
        ),
    ],
)
def test_invalid_request_fails_without_writing_output(
    spark, tmp_path, job, arguments, complaint
):
    with pytest.raises(JobError, match=complaint):
        run_job(spark, job, output_path=str(tmp_path), **arguments)
    assert not list_entry_names(tmp_path)


def test_job_requires_output_path(spark):
    with pytest.raises(JobError, match="output_path is required"):
        run_job(
            spark, "review", Settings(output_path=""), store_path="store", category="a"
        )


def test_arguments_override_settings_unless_empty_or_zero():
    settings = Settings(category="Optics", minimum_reviews=5)
    merged = settings.override(
        category="", minimum_reviews=0, maximum_reviews=9, seed=None
    )
    assert merged == Settings(category="Optics", minimum_reviews=5, maximum_reviews=9)
    with pytest.raises(JobError, match="unknown settings: catgory"):
        settings.override(catgory="Optics")


def test_settings_override_dataset_preset():
    spec = Settings(
        source={"name": "films", "item": "film", "max_likes": 9}, seed=4
    ).dataset(TINY_SPEC)
    assert (spec.source.ids, spec.source.max_likes, spec.seed) == ("film_ids", 9, 4)
    assert spec.target == TINY_SPEC.target


def test_cli_merges_settings_file_with_options(spark, folder, tmp_path):
    settings_file = tmp_path / "settings.json"
    settings_file.write_text(
        json.dumps({"store_path": tables.path(folder, "raw_reviews"), "category": "_"})
    )
    options = ["--job", "review", "--settings", str(settings_file), "--category", "007"]
    with pytest.raises(SystemExit):
        main(options)
    main([*options, "--output_path", f"{tmp_path}/out"])
    assert list_entry_names(tmp_path / "out") == {"007"}


def test_validation_checks_all_tables_before_writing_any(spark, folder, tmp_path):
    valid_path = tables.path(folder, "book_reviews")
    reviews_df = spark.read.parquet(valid_path).drop("loaded_at")
    reviews_df.withColumn("star_rating", reviews_df.customer_id).write.parquet(
        f"{tmp_path}/bad"
    )
    error_pattern = "bad: column star_rating is string.*loaded_at is missing"
    with pytest.raises(SchemaError, match=error_pattern):
        validate_tables(
            spark, {"good": valid_path, "bad": f"{tmp_path}/bad"}, f"{tmp_path}/out"
        )
    assert list_entry_names(tmp_path) == {"bad"}
