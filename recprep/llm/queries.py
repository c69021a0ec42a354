"""Queries that run the text operators on a data directory's tables with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
)

from recprep.llm import (
    chat,
    decontamination,
    html_templates,
    language,
    line_dedup,
    packing,
    simhash,
    toxicity,
)
from recprep.llm.documents import in_fold
from recprep.llm.tokens import read_tokenizer

PACKING_TOKENIZER = "word_bpe_49k.json"
CHAT_TOKENIZER = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding one of four folds out of profile training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    predictions = language.identify_languages(
        docs, language.learn_profiles(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "fit"
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation per speaker perspective, as text and token ids with loss masks."""
    perspectives = chat.build_speaker_perspectives(
        read_table(spark, data_dir, "conversations")
    )
    examples = chat.render_chatml(
        chat.tokenize(perspectives, read_tokenizer(CHAT_TOKENIZER))
    )
    return examples.withColumn("n_turns", size("messages")).select(
        "conv_id",
        "part",
        "speaker",
        "n_turns",
        "text",
        "mask_spans",
        "input_ids",
        "loss_mask",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence id and offset of each document piece, with a CRC32 of its token ids."""
    docs = read_table(spark, data_dir, "documents")
    pieces = packing.tokenize_and_split(docs, read_tokenizer(PACKING_TOKENIZER))
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's benchmark overlap by words covered and benchmark items matched."""
    overlaps = decontamination.find_overlaps(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    n_hit = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return overlaps.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding one of five folds out of model training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    train_labels = read_table(spark, data_dir, "labels").filter(~held_out)
    model = toxicity.train_toxicity(toxicity.sample_examples(docs, train_labels))
    predicted = (col("score") >= 0.5).cast("int")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in characters."""
    articles = html_templates.extract_main_text(read_table(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", length("text").cast("long"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with duplicate lines removed, along with the removed line numbers."""
    deduped = line_dedup.dedup_lines(read_table(spark, data_dir, "documents"))
    return deduped.withColumn("n_removed", size("removed_lines").cast("long"))
