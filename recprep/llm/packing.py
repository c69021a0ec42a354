"""Best-fit bin packing of documents into training sequences, planned from a length histogram.

The number of distinct piece lengths is bounded by the sequence capacity, so best-fit decreasing
runs on the histogram in time independent of the number of documents. Each piece is then assigned
a slot by its rank among pieces of the same length.

Edge cases: null or empty text yields only the end-of-document id. Long text is split into as many
pieces as needed. Every row is packed, including rows with null or duplicate ids. Pieces of equal
length are assigned slots in an order that depends on their ids. Empty input produces empty output,
and other document columns are never read, regardless of their names.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from recprep.llm.batches import with_memory_release, iter_text_chunks
from recprep.llm.documents import text_or_empty
from recprep.llm.tokens import ID_BYTES, load_tokenizer, make_text_encoder
from recprep.operators.skew import get_shuffle_partitions
from recprep.runtime import create_literal_df, materialize, materialize_with_size

MAX_SEQUENCE_LENGTH = 2048

_TEXT_CHUNK_BYTES = 8 << 20


class SlotAllocation(NamedTuple):
    """Slots allocated to ``pieces`` pieces of the same length, with ranks from ``first_rank``.

    Starting at ``first_sequence``, each sequence holds ``per_sequence`` of them, laid out
    contiguously from ``first_offset``.
    """

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def tokenize_and_split(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = MAX_SEQUENCE_LENGTH,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the result if it exceeds ``capacity``.

    Returns (doc_id, piece, start, length, ids), where ``ids`` holds little-endian 32-bit integers.
    ``tokenizer`` comes from ``read_tokenizer``.
    """
    if capacity < 1:
        raise ValueError("a sequence must have room for a token")
    return docs.select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    ).mapInArrow(
        with_memory_release(
            partial(
                _tokenize_and_split_batches,
                tokenizer=tokenizer,
                capacity=capacity,
                end_id=end_id,
            )
        ),
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _tokenize_and_split_batches(
    batches: Iterator[pa.RecordBatch], tokenizer: str, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    encode = make_text_encoder(load_tokenizer(tokenizer))
    end_id_bytes = end_id.to_bytes(ID_BYTES, "little")
    max_piece_bytes = capacity * ID_BYTES
    int64 = pa.int64()
    row_type = pa.struct(
        {
            "doc_id": int64,
            "piece": pa.int32(),
            "start": int64,
            "length": int64,
            "ids": pa.binary(),
        }
    )
    for batch in batches:
        doc_ids = iter(batch["doc_id"].to_pylist())
        for texts in iter_text_chunks(batch["text"], _TEXT_CHUNK_BYTES):
            rows = []
            for encoded in encode(texts):
                doc_id = next(doc_ids)
                ids = encoded.as_py() + end_id_bytes
                for piece, offset in enumerate(range(0, len(ids), max_piece_bytes)):
                    piece_ids = ids[offset : offset + max_piece_bytes]
                    rows.append(
                        (
                            doc_id,
                            piece,
                            piece * capacity,
                            len(piece_ids) // ID_BYTES,
                            piece_ids,
                        )
                    )
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))


def plan_slots(
    histogram: Mapping[int, int], capacity: int = MAX_SEQUENCE_LENGTH
) -> list[SlotAllocation]:
    """Plan slot allocations by running best-fit decreasing on a histogram of piece lengths.

    Identically filled sequences are tracked as one range. Each length adds at most two ranges, and
    each use of a range at least halves its free space, so the plan has at most about
    2 * capacity * log2(capacity) entries regardless of the number of pieces.
    """
    if any(length is None or not 1 <= length <= capacity for length in histogram):
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    # Sorted (free space, first sequence, sequence count). Start with one empty sequence per piece.
    ranges = [(capacity, 0, sum(histogram.values()))]
    plan = []
    for length in sorted(histogram, reverse=True):
        assigned = 0
        while remaining := histogram[length] - assigned:
            free_space, first_sequence, num_sequences = ranges.pop(
                bisect_left(ranges, (length,))
            )
            per_sequence = min(free_space // length, remaining)
            num_used = min(num_sequences, remaining // per_sequence)
            plan.append(
                SlotAllocation(
                    length,
                    assigned,
                    num_used * per_sequence,
                    first_sequence,
                    per_sequence,
                    capacity - free_space,
                )
            )
            assigned += num_used * per_sequence
            insort(
                ranges, (free_space - per_sequence * length, first_sequence, num_used)
            )
            if num_used < num_sequences:
                insort(
                    ranges,
                    (free_space, first_sequence + num_used, num_sequences - num_used),
                )
    return plan


def pack_pieces(pieces: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows of (doc_id, piece, length) in a single shuffle.

    Existing columns with those two names are replaced, and all others are passed through. Ranking
    within a length is salted into buckets so the full-length pieces of long documents do not all
    land in one task.
    """
    bucket = pmod(xxhash64("doc_id", "piece"), lit(get_shuffle_partitions(pieces)))
    salted_pieces = materialize(
        pieces.drop("sequence_id", "offset").select(
            col("length").cast("long"), bucket.alias("bucket"), struct("*").alias("row")
        )
    )
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("bucket")
    ) - col("count")
    buckets = materialize_with_size(
        salted_pieces.groupBy("length", "bucket")
        .count()
        .withColumn("before", rank_offset)
    )
    histogram = buckets.rows.groupBy("length").agg(F.sum("count")).limit(capacity + 1)
    plan = create_literal_df(
        pieces.sparkSession,
        plan_slots(dict(histogram.collect()), capacity),
        ", ".join(f"{name} long" for name in SlotAllocation._fields),
    )

    bucket_window = Window.partitionBy("length", "bucket").orderBy(
        "row.doc_id", "row.piece"
    )
    slot_index = col("before") + col("place") - col("first_rank")
    sequence_id = col("first_sequence") + call_function(
        "div", slot_index, col("per_sequence")
    )
    offset = col("first_offset") + slot_index % col("per_sequence") * col("length")
    return (
        salted_pieces.withColumn("place", row_number().over(bucket_window) - 1)
        .join(buckets.lookup, ["length", "bucket"])
        .join(broadcast(plan), "length")
        .filter((slot_index >= 0) & (slot_index < col("pieces")))
        .select("row.*", sequence_id.alias("sequence_id"), offset.alias("offset"))
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one (sequence_id, ids, doc_ids, offsets) row per sequence."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select("sequence_id", ids, "parts.doc_id", "parts.offset")
        .toDF("sequence_id", "ids", "doc_ids", "offsets")
    )
