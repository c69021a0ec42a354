"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. Every stage except the last preserves the columns
of ``docs``, including any extra ones. All stages accept an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from recprep.llm import decontamination, language, line_dedup, packing, simhash
from recprep.llm.queries import PACKING_TOKENIZER, read_table
from recprep.llm.tokens import read_tokenizer
from recprep.runtime import new_scratch_path


def filter_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the language profiles learned from the ``lang`` labels.

    Null texts and texts with no letters are also dropped. A null ``lang`` only excludes the row
    from profile training. Duplicate rows are kept or dropped together.
    """
    return language.filter_by_language(docs, language.learn_profiles(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that lose all words.

    ``n_chars`` is recomputed from the new text. Null texts, blank texts and duplicate rows are kept.
    """
    return line_dedup.drop_repeated_lines(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id from each cluster of SimHash near-duplicates.

    Null and blank texts form a single cluster, and duplicate rows are reduced to one.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=2)


def remove_benchmark_contamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a training sequence.

    Every input row is packed. A null text produces only the end-of-document token.
    """
    packed_df = packing.pack_pieces(
        packing.tokenize_and_split(docs, read_tokenizer(PACKING_TOKENIZER))
    )
    return packed_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", filter_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_contamination),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result to Parquet as the next stage's input.

    ``output_dir`` must not already contain stage outputs. It defaults to a new shared scratch path.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
