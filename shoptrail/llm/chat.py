"""Build chat training examples from conversations with any number of participants.

A conversation is rendered once per participant. That participant takes the assistant role, whose
messages contribute to the loss. All others are named users, whose messages only provide context:

    <|im_start|>user name=ann
    Is it in stock?<|im_end|>
    <|im_start|>assistant
    It is.<|im_end|>
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.batches import lengths_to_offsets, slice_batches
from shoptrail.llm.corpus import sanitize_text
from shoptrail.operators.joins import broadcast_if_small, prepare_for_skew_join
from shoptrail.operators.ranking import with_global_row_number
from shoptrail.sources.scratch import materialize_as_parquet

START, END = "<|im_start|>", "<|im_end|>"
UNKNOWN_SPEAKER = "unknown"

# Pre-tokenization pattern used by byte-level BPE.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# SPLIT_PATTERN overflows the regex stack on very long runs, so long texts are encoded in chunks.
# Chunks end at a word boundary where possible, to avoid splitting a token.
_TEXT_CHUNK_PATTERN = re.compile(r".{1,100000}(?:\Z|(?<=\S)(?= ))|.{100000}", re.DOTALL)


def build_speaker_perspectives(
    turns: DataFrame,
    speaker_column: str = "role",
    system_speaker: str = "system",
    turns_per_part: int = 256,
) -> DataFrame:
    """Return (conv_id, assistant, part, messages, text, loss_spans) for each speaker's perspective.

    `turns` must contain conv_id, turn, text and `speaker_column`. `system_speaker` keeps the system
    role and gets no perspective. `loss_spans` holds the start and end code point offsets in `text`
    of each assistant message, including its end token. Conversations longer than `turns_per_part`
    are split into parts, numbered from 0, so no task has to hold more than one part at a time.
    Concatenating the parts' texts gives the full dialogue.

    Turns are ordered by `turn`, with nulls last and ties broken deterministically. Duplicate rows
    and rows with a null conv_id are dropped. Null texts become empty, long texts are not truncated,
    and null or blank speakers become `unknown`. Special tokens in the text are escaped to prevent
    turn injection.
    """
    speaker_name = F.coalesce(
        F.nullif(F.trim(sanitize_text(speaker_column)), F.lit("")),
        F.lit(UNKNOWN_SPEAKER),
    )
    content = F.regexp_replace(
        sanitize_text("text"), r"<\|(im_start|im_end)\|>", "<$1>"
    )
    sort_key = F.struct(
        F.isnull("turn").alias("unnumbered"),
        F.coalesce(F.col("turn").cast("long"), F.lit(0)).alias("turn"),
        F.xxhash64(speaker_name, sanitize_text("text")).alias("tie"),
    )
    cleaned_turns = turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        sort_key.alias("place"),
        speaker_name.alias("speaker"),
        content.alias("content"),
    )
    turn_parts, participants = _split_long_conversations(
        cleaned_turns.drop("content"), turns_per_part
    )

    role = (
        F.when(F.col("speaker") == system_speaker, "system")
        .otherwise("user")
        .alias("role")
    )
    sorted_turns = F.array_sort(
        F.collect_set(F.struct("place", "speaker", role, "content"))
    )
    speakers = F.when(F.col("member").isNull(), F.array_distinct("turns.speaker"))
    perspectives = (
        cleaned_turns.join(turn_parts, ["conv_id", "place"], "left")
        .groupBy("conv_id", F.coalesce("part", F.lit(0)).alias("part"))
        .agg(sorted_turns.alias("turns"))
        .join(participants, "conv_id", "left")
        .withColumn("assistant", F.explode(speakers.otherwise(F.array("member"))))
        .filter(F.col("assistant") != system_speaker)
        .select(
            "conv_id",
            "assistant",
            "part",
            F.transform("turns", _build_message).alias("messages"),
        )
    )
    rendered = F.transform(
        "messages", lambda m: F.concat(_format_header(m), m.content, F.lit(f"{END}\n"))
    )
    return perspectives.withColumns(
        {"text": F.array_join(rendered, ""), "loss_spans": _compute_loss_spans()}
    )


def with_tokens(
    perspectives: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Replace `messages` with `input_ids` and `loss_mask` in `build_speaker_perspectives` output.

    `ranks_path` points to a tiktoken vocabulary; the two special tokens get the next ids after its
    highest. Headers and contents are encoded separately so no token crosses a loss mask boundary.
    """
    vocabulary = Path(ranks_path).read_bytes()
    segments = F.transform(
        "messages",
        lambda m: F.struct(
            _format_header(m).alias("header"),
            m.content.alias("content"),
            (m.role == "assistant").alias("learned"),
        ),
    )
    passthrough_df = perspectives.select(
        "conv_id", "assistant", "part", "text", "loss_spans"
    )
    schema = f"{passthrough_df.schema.toDDL()}, input_ids array<int>, loss_mask array<boolean>"
    return perspectives.select(
        *passthrough_df.columns, segments.alias("segments")
    ).mapInArrow(
        lambda batches: _tokenize_batches(batches, vocabulary, pattern), schema
    )


def _split_long_conversations(
    turns: DataFrame, turns_per_part: int
) -> tuple[DataFrame, DataFrame]:
    """Assign turns to parts for conversations longer than `turns_per_part`.

    Returns the part assignments (conv_id, place, part) and the participants (conv_id, member).
    """
    turn_counts = turns.groupBy("conv_id").count()
    long_conv_ids = materialize_as_parquet(
        turn_counts.filter(F.col("count") > turns_per_part).select("conv_id")
    )
    long_conv_turns = materialize_as_parquet(
        turns.join(broadcast_if_small(long_conv_ids), "conv_id", "semi").distinct()
    )
    numbered = with_global_row_number(
        long_conv_turns.select("conv_id", "place"), ["conv_id", "place"], "position"
    )
    conv_starts = numbered.groupBy("conv_id").agg(F.min("position").alias("first"))
    part = F.floor((F.col("position") - F.col("first")) / turns_per_part).alias("part")
    turn_parts = numbered.join(prepare_for_skew_join(conv_starts), "conv_id").select(
        "conv_id", "place", part
    )
    participants = long_conv_turns.select(
        "conv_id", F.col("speaker").alias("member")
    ).distinct()
    return broadcast_if_small(materialize_as_parquet(turn_parts)), broadcast_if_small(
        materialize_as_parquet(participants)
    )


def _build_message(turn: Column) -> Column:
    """Convert a turn to a message from the perspective of the speaker in the `assistant` column."""
    role = F.when(turn.speaker == F.col("assistant"), "assistant").otherwise(turn.role)
    name = F.when(role == "user", F.regexp_replace(turn.speaker, r"(?U)[\s<>|]", "_"))
    return F.struct(
        role.alias("role"), name.alias("name"), turn.content.alias("content")
    )


def _format_header(message: Column) -> Column:
    role_label = F.concat_ws(" name=", message["role"], message["name"])
    return F.concat(F.lit(START), role_label, F.lit("\n"))


def _compute_loss_spans() -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc.done + F.length(_format_header(message))
        end = start + F.length(message.content) + len(END)
        extended_spans = F.array_append(
            acc.spans, F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(message.role == "assistant", extended_spans).otherwise(acc.spans)
        return F.struct((end + 1).alias("done"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start: long, end: long>>")
    initial_state = F.struct(
        F.lit(0).cast("long").alias("done"), empty_spans.alias("spans")
    )
    return F.aggregate(
        "messages", initial_state, accumulate_spans, lambda acc: acc.spans
    )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: bytes, pattern: str
) -> Iterator[pa.RecordBatch]:
    entries = map(bytes.split, vocabulary.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    special_tokens = {
        token: max(ranks.values()) + n for n, token in enumerate((START, END), 1)
    }
    bpe = tiktoken.Encoding(
        "chat", pat_str=pattern, mergeable_ranks=ranks, special_tokens=special_tokens
    )

    # Cache encodings, since a conversation's perspectives are adjacent and share message contents.
    @lru_cache(maxsize=1024)
    def encode(text: str) -> np.ndarray:
        token_ids = (
            bpe.encode(chunk, allowed_special="all")
            for chunk in _TEXT_CHUNK_PATTERN.findall(text)
        )
        return np.fromiter(chain.from_iterable(token_ids), np.int32)

    for batch in slice_batches(batches):
        messages = batch["segments"].flatten().to_pylist()
        token_arrays = [
            encode(text)
            for m in messages
            for text in (m["header"], m["content"], END, "\n")
        ]
        loss_flags = [
            flag
            for m in messages
            for flag in (False, m["learned"], m["learned"], False)
        ]
        lengths = np.array([len(tokens) for tokens in token_arrays])
        offsets = lengths_to_offsets(lengths)[::4][
            lengths_to_offsets(batch["segments"].value_lengths().to_numpy())
        ]
        input_ids = pa.ListArray.from_arrays(offsets, np.concatenate(token_arrays))
        loss_mask = pa.ListArray.from_arrays(offsets, np.repeat(loss_flags, lengths))
        output_batch = batch.drop_columns(["segments"])
        yield output_batch.append_column("input_ids", input_ids).append_column(
            "loss_mask", loss_mask
        )
