"""Convert conversations into training examples, one from each participant's perspective.

In a participant's perspective, their own turns get the assistant role and count toward the loss.
Other speakers become named users, and system turns keep the system role.

Edge cases: null text becomes an empty turn, and long texts are not truncated. A turn with a null
speaker is attributed to the user ``unknown`` and produces no perspective. Null turn numbers sort
last, and ties are broken by speaker and text. Duplicate rows count as one turn. Rows with a null
conversation id form one conversation. A conversation with no participants produces one row, with a
null speaker and no training targets. Empty input produces an empty result, and extra columns are
ignored regardless of their names.
"""

from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    arrow_udf,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode_outer,
    length,
    lit,
    regexp_replace,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from recprep.llm.arrays import prefix_sums
from recprep.llm.batches import iter_text_chunks
from recprep.llm.documents import text_or_empty
from recprep.llm.tokens import ID_BYTES, load_tokenizer, make_text_encoder
from recprep.operators.indexing import with_group_row_number
from recprep.operators.skew import skew_join, filter_keys_by_aggregate

MAX_TURNS_PER_PART = 512
UNKNOWN_SPEAKER = "unknown"

# ChatML message delimiters.
MESSAGE_START = "<|im_start|>"
MESSAGE_END = "<|im_end|>"

_TEXT_CHUNK_BYTES = 4 << 20


def build_speaker_perspectives(
    turns: DataFrame,
    speaker_col: str = "role",
    system_speakers: Collection[str] = ("system",),
    part_turns: int = MAX_TURNS_PER_PART,
) -> DataFrame:
    """Build (conv_id, part, speaker, messages) from rows of (conv_id, turn, speaker, text).

    ``messages`` is an ordered array of (role, name, content). Conversations longer than
    ``part_turns`` turns are split into parts to bound row size and task memory. Each part produces
    one row for every participant who speaks in it.
    """

    def is_participant(speaker: Column) -> Column:
        return speaker.isNotNull() & ~speaker.isin(list(system_speakers))

    def build_message(turn: Column) -> Column:
        role = (
            when(turn["speaker"] == col("speaker"), "assistant")
            .when(turn["speaker"].isin(list(system_speakers)), "system")
            .otherwise("user")
        )
        name = when(role == "user", coalesce(turn["speaker"], lit(UNKNOWN_SPEAKER)))
        return struct(
            role.alias("role"), name.alias("name"), turn["content"].alias("content")
        )

    turn = struct(
        col("turn").isNull().alias("unnumbered"),
        col("turn").alias("number"),
        col(speaker_col).cast("string").alias("speaker"),
        text_or_empty().alias("content"),
    )
    keyed_turns = turns.select(
        struct("conv_id").alias("conversation"), turn.alias("turn")
    )
    participants = F.filter(array_distinct("turns.speaker"), is_participant)
    return (
        _assign_parts(keyed_turns, part_turns)
        .groupBy("conversation", "part")
        .agg(sort_array(collect_set("turn")).alias("turns"))
        .withColumn("speaker", explode_outer(participants))
        .withColumn("messages", transform("turns", build_message))
        .select("conversation.conv_id", "part", "speaker", "messages")
    )


def _assign_parts(turns: DataFrame, part_turns: int) -> DataFrame:
    """Add a ``part`` column, range-sorting only the conversations that may need to be split."""
    key_cols = ["conversation"]
    oversized_keys, key_counts = filter_keys_by_aggregate(
        turns, key_cols, count("*") > part_turns
    )
    single_part_df = turns.withColumn("part", lit(0))
    if not oversized_keys.size:
        return single_part_df
    turns_to_split = skew_join(
        turns, oversized_keys, key_cols, "left_semi", key_counts
    ).distinct()
    part = call_function("div", col("number") - 1, lit(part_turns)).cast("int")
    multi_part_df = with_group_row_number(turns_to_split, key_cols, ["turn"]).select(
        *key_cols, "turn", part
    )
    return skew_join(
        single_part_df, oversized_keys, key_cols, "left_anti", key_counts
    ).union(multi_part_df)


def _message_header(message: Column) -> Column:
    """Build a message's header line, sanitizing the name to prevent ChatML injection."""
    name = regexp_replace(message["name"], r"[\s<|>]+", "_")
    return concat(concat_ws(" name=", message["role"], name), lit("\n"))


def render_chatml(perspectives: DataFrame) -> DataFrame:
    """Render the messages as ChatML, adding ``text`` and ``mask_spans`` columns.

    Spans are (start, end) code point offsets with an exclusive end. Each covers one assistant
    message's content and its closing delimiter.
    """

    def render_message(message: Column) -> Column:
        return concat(
            lit(MESSAGE_START),
            _message_header(message),
            message["content"],
            lit(f"{MESSAGE_END}\n"),
        )

    def build_mask_span(message: Column, end_offset: Column) -> Column:
        end = end_offset - len("\n")
        start = end - len(MESSAGE_END) - length(message["content"])
        is_assistant = message["role"] == "assistant"
        return when(is_assistant, struct(start.alias("start"), end.alias("end")))

    end_offsets = prefix_sums(
        transform("messages", lambda message: length(render_message(message)))
    )
    return perspectives.withColumns(
        {
            "text": array_join(transform("messages", render_message), ""),
            "mask_spans": array_compact(
                zip_with("messages", end_offsets, build_mask_span)
            ),
        }
    )


def tokenize(perspectives: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``input_ids`` and a ``loss_mask`` that is 1 within the spans from ``render_chatml``.

    ``tokenizer`` comes from ``read_tokenizer``. The ChatML delimiters are added to its vocabulary
    if missing. Content is encoded separately as plain text, so no token crosses a mask boundary
    and a literal delimiter in the content is not encoded as a special token.
    """

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(_DialogueEncoder(tokenizer), batches)

    def to_encoder_input(message: Column) -> Column:
        return struct(
            _message_header(message).alias("header"),
            message["content"].alias("content"),
            (message["role"] == "assistant").alias("trained"),
        )

    encoded = arrow_udf(encode, "ids array<int>, mask array<byte>")(
        transform("messages", to_encoder_input)
    )
    return perspectives.withColumns(
        {"input_ids": encoded["ids"], "loss_mask": encoded["mask"]}
    )


class _DialogueEncoder:
    """Encodes a batch of dialogues, each a list of (header, content, trained), as (ids, mask)."""

    def __init__(self, tokenizer_definition: str):
        tokenizer = load_tokenizer(tokenizer_definition)
        tokenizer.add_special_tokens([MESSAGE_START, MESSAGE_END])
        tokenizer.encode_special_tokens = True
        self._encode = make_text_encoder(tokenizer)
        self._open, self._close = (
            tokenizer.token_to_id(token).to_bytes(ID_BYTES, "little")
            for token in (MESSAGE_START, MESSAGE_END)
        )
        self._newline = self._encode(pa.array(["\n"]))[0].as_py()

    def __call__(self, dialogues: pa.Array) -> pa.Array:
        headers, contents, is_assistant = dialogues.flatten().flatten()
        header_ids = pc.binary_join_element_wise(self._open, self._ids(headers), b"")
        body_ids = pc.binary_join_element_wise(self._ids(contents), self._close, b"")
        segments = header_ids, body_ids, pa.repeat(self._newline, len(is_assistant))
        encoded_messages = pc.binary_join_element_wise(*segments, b"")
        token_ids = np.frombuffer(b"".join(encoded_messages.to_pylist()), "<i4")

        token_counts = (
            np.column_stack([pc.binary_length(segment) for segment in segments])
            // ID_BYTES
        )
        segment_mask = np.outer(is_assistant, [False, True, False]).astype(np.int8)
        loss_mask = np.repeat(segment_mask.ravel(), token_counts.ravel())

        message_offsets = np.append(0, np.cumsum(dialogues.value_lengths()))
        token_offsets = pa.array(
            np.append(0, token_counts.sum(axis=1).cumsum())[message_offsets], pa.int32()
        )
        list_arrays = [
            pa.ListArray.from_arrays(token_offsets, values)
            for values in (token_ids, loss_mask)
        ]
        return pa.StructArray.from_arrays(list_arrays, ["ids", "mask"])

    def _ids(self, texts: pa.Array) -> pa.Array:
        # Deduplicate first: a dialogue's perspectives are adjacent and share headers and contents.
        dict_encoded = texts.dictionary_encode()
        chunks = iter_text_chunks(dict_encoded.dictionary, _TEXT_CHUNK_BYTES)
        return pa.concat_arrays([self._encode(chunk) for chunk in chunks]).take(
            dict_encoded.indices
        )
