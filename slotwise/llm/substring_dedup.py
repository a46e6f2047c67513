"""Substring deduplication: remove long passages that also occur in a document with a smaller id.

Recompression assigns each sliding window of words an anchor symbol, so that identical windows have
the same anchor. Adjacent windows usually share an anchor too and are merged into a span, so only
about one row per twenty words is shuffled:

1. Spans whose anchor occurs in only one document are filtered out, which prunes most of a corpus.
2. A span whose content (hashed as ``wording``) occurs in a document with a smaller id is a
   duplicate in its entirety.
3. When spans with different content share an anchor, as at the boundaries of a duplicate passage,
   each variant is compared window by window in the first document that contains it.

Spans and windows are compared by the SHA-256 of their words, truncated to 64 bits within an anchor
and 128 bits globally. Minimums use partial aggregation, and joins salt the skewed anchors of
frequent passages.
"""

from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    inline,
    isnotnull,
    lit,
    pmod,
    struct,
    when,
)
from xxhash import xxh3_64_intdigest

from slotwise.llm.blocks import (
    apply_in_blocks,
    count_per_segment,
    to_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    to_struct_array,
)
from slotwise.llm.recompression import window_anchors
from slotwise.llm.text import (
    to_binary_array,
    document_key,
    split_words,
    utf8_bytes,
    to_valid_utf8,
    word_starts,
)
from slotwise.operators.ordering import get_shuffle_partitions
from slotwise.operators.skew import salted_join
from slotwise.sources.workspace import stage

WINDOW_WORDS = 50

SPANS_SCHEMA = "array<struct<anchor: long, wording: long, start: int, windows: int>>"
WINDOWS_SCHEMA = "array<struct<digest: binary, starts: array<int>>>"
REMAINDER_SCHEMA = (
    "struct<text: string, n_words: long, n_removed: long,"
    " removed: array<struct<start: int, end: int>>>"
)


def _find_anchor_spans(texts: pa.Array, width: int) -> pa.Array:
    """Return each text's maximal runs of consecutive windows that share an anchor."""
    words = split_words(texts)
    encoded = words.flat.dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    counts = np.maximum(np.diff(words.offsets) - width + 1, 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    text_ids = offsets_to_segment_ids(lengths_to_offsets(counts))
    anchors = window_anchors(word_hashes[encoded.indices.to_numpy()], starts, width)

    run_starts = np.flatnonzero(
        np.diff(anchors, prepend=-1) | np.diff(text_ids, prepend=-1)
    )
    window_counts = np.diff(run_starts, append=len(starts))
    starts = starts[run_starts]
    text_ids = text_ids[run_starts]
    passages = words.passages(starts, starts + window_counts + width - 1)
    spans = to_struct_array(
        anchor=anchors[run_starts],
        wording=np.frombuffer(
            b"".join(sha256(p).digest()[:8] for p in passages), "<i8"
        ),
        start=(starts - words.offsets[text_ids]).astype(np.int32),
        windows=window_counts.astype(np.int32),
    )
    return to_list_array(np.searchsorted(text_ids, np.arange(len(texts) + 1)), spans)


def _flatten_spans(stretches: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start position and window count of each span."""
    text_ids = offsets_to_segment_ids(
        lengths_to_offsets(pc.list_value_length(stretches).fill_null(0))
    )
    spans = stretches.flatten()
    return text_ids, spans.field("start").to_numpy(), spans.field("windows").to_numpy()


def _window_digests(texts: pa.Array, stretches: pa.Array, width: int) -> pa.Array:
    """Return the digest and start positions of each distinct window in each text's spans."""
    words = split_words(texts)
    text_ids, span_starts, window_counts = _flatten_spans(stretches)
    starts = concat_ranges(span_starts, window_counts)
    text_ids = np.repeat(text_ids, window_counts)
    flat_starts = starts + words.offsets[text_ids]
    passages = words.passages(flat_starts, flat_starts + width)
    digests = pa.array(
        [sha256(window).digest()[:16] for window in passages], pa.binary()
    )

    keys = text_ids << 32 | digests.dictionary_encode().indices.to_numpy()
    order = np.argsort(keys, kind="stable")
    group_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    distinct_windows = to_struct_array(
        digest=digests.take(order[group_starts]),
        starts=to_list_array(
            np.append(group_starts, len(order)), starts[order].astype(np.int32)
        ),
    )
    return to_list_array(
        np.searchsorted(text_ids[group_starts], np.arange(len(texts) + 1)),
        distinct_windows,
    )


def _remove_spans(texts: pa.Array, stretches: pa.Array, width: int) -> pa.Array:
    """Remove the words covered by the spans, along with each word's trailing whitespace."""
    data, offsets = utf8_bytes(texts)
    word_byte_starts = word_starts(data, offsets)
    word_offsets = np.searchsorted(word_byte_starts, offsets)
    num_words = len(word_byte_starts)

    text_ids, span_starts, window_counts = _flatten_spans(stretches)
    flat_starts = span_starts + word_offsets[text_ids]
    start_counts = np.bincount(flat_starts, minlength=num_words + 1)
    end_counts = np.bincount(
        flat_starts + window_counts + width - 1, minlength=num_words + 1
    )
    is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0

    # Label removed words by text so that spans do not merge across text boundaries.
    labels = is_removed * (offsets_to_segment_ids(word_offsets) + 1)
    starts = np.flatnonzero(is_removed & (np.diff(labels, prepend=0) != 0))
    ends = np.flatnonzero(is_removed & (np.diff(labels, append=0) != 0)) + 1
    text_ids = labels[starts] - 1
    span_offsets = np.searchsorted(text_ids, np.arange(len(texts) + 1))
    removed_spans = to_struct_array(
        start=(starts - word_offsets[text_ids]).astype(np.int32),
        end=(ends - word_offsets[text_ids]).astype(np.int32),
    )

    byte_ends = np.minimum(
        np.append(word_byte_starts, len(data))[ends], offsets[text_ids + 1]
    )
    byte_lengths = byte_ends - word_byte_starts[starts]
    remaining_bytes = np.delete(
        data, concat_ranges(word_byte_starts[starts], byte_lengths)
    )
    return to_struct_array(
        text=to_binary_array(
            remaining_bytes, offsets - lengths_to_offsets(byte_lengths)[span_offsets]
        ).cast(texts.type),
        n_words=np.diff(word_offsets),
        n_removed=count_per_segment(is_removed, word_offsets),
        removed=to_list_array(span_offsets, removed_spans),
    )


def _find_shared_anchors(stretches: DataFrame, id_col: str) -> DataFrame:
    """Return the anchors that occur with more than one distinct value of ``id_col``."""
    anchors_df = stretches.groupBy("anchor").agg(
        (F.min(id_col) < F.max(id_col)).alias("is_shared")
    )
    return stage(anchors_df.where("is_shared").select("anchor"))


def _collect_spans_by_document(stretches: DataFrame) -> DataFrame:
    """Collect each document's spans into an array no longer than twice its word count."""
    key = document_key("doc_id", "content_hash").alias("key")
    spans = collect_set(struct("start", "windows")).alias("stretches")
    return stretches.groupBy(key).agg(spans)


def _find_duplicate_windows(windows_df: DataFrame) -> DataFrame:
    """Return the windows whose digest also occurs with a smaller ``doc_id``.

    Uses two stages to handle skew. Windows are first compared within salted partitions (``heat``
    is the salt). Known duplicates keep their salt, and only the rows with each partition's minimum
    id are compared globally, so no single task receives all windows of a frequent passage.
    """

    def is_duplicate() -> Column:
        return col("doc_id") > F.min("doc_id").over(
            Window.partitionBy("digest", "heat")
        )

    salted_df = windows_df.withColumn(
        "heat", pmod(F.hash("doc_id"), get_shuffle_partitions(windows_df))
    )
    regrouped_df = salted_df.withColumn("heat", when(is_duplicate(), col("heat")))
    return regrouped_df.withColumn("lost", isnotnull("heat") | is_duplicate()).where(
        "lost"
    )


def _find_duplicate_spans(texts: DataFrame, width: int) -> DataFrame:
    """Return each document's window ranges that also occur in a document with a smaller id."""
    anchor_spans = apply_in_blocks(
        partial(_find_anchor_spans, width=width), SPANS_SCHEMA, col("text")
    )
    spans_df = stage(
        texts.where(isnotnull("key.doc_id")).select("key.*", inline(anchor_spans))
    )
    shared_anchors_df = _find_shared_anchors(spans_df, "doc_id")
    candidates_df = stage(
        salted_join(spans_df, shared_anchors_df, ["anchor"], "left_semi")
    )

    variants_df = stage(
        candidates_df.groupBy("anchor", "wording").agg(
            F.min("doc_id").alias("first_id")
        )
    )
    flagged_df = salted_join(candidates_df, variants_df, ["anchor", "wording"], "inner")
    flagged_df = flagged_df.withColumn("is_copy", col("doc_id") > col("first_id"))
    flagged_df = stage(flagged_df.drop("wording", "first_id"))

    ambiguous_anchors_df = _find_shared_anchors(variants_df, "first_id")
    unresolved_df = salted_join(
        flagged_df.where(~col("is_copy")), ambiguous_anchors_df, ["anchor"], "left_semi"
    )
    digest_fn = partial(_window_digests, width=width)
    windows_df = texts.join(
        stage(_collect_spans_by_document(unresolved_df)), "key"
    ).select(
        "key.*",
        inline(
            apply_in_blocks(digest_fn, WINDOWS_SCHEMA, col("text"), col("stretches"))
        ),
    )
    span_cols = ["doc_id", "content_hash", "start", "windows"]
    duplicates_df = _find_duplicate_windows(windows_df).withColumn(
        "start", explode("starts")
    )
    single_windows_df = duplicates_df.withColumn("windows", lit(1))
    return (
        flagged_df.where("is_copy")
        .select(*span_cols)
        .unionByName(single_windows_df.select(*span_cols))
    )


def remove_repeated_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove every window of ``window_words`` words that also occurs with a smaller ``doc_id``.

    For each row, returns ``doc_id``, the remaining ``text`` with its original whitespace,
    ``n_words``, ``n_removed`` and the ``removed`` spans as zero-based, end-exclusive word indices.
    Windows are matched against the original input. Duplicates within a text, or between rows that
    share an id, are not removed. Rows with a null id are excluded from matching and keep all their
    words. Null text is treated as empty, other columns are ignored, and empty input produces empty
    output.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word")
    key = document_key("doc_id", F.hash("text"))
    # Both joins below need exactly these columns, so they share one shuffle of the texts.
    texts_df = docs.select(key.alias("key"), to_valid_utf8("text").alias("text"))
    joined_df = texts_df.join(
        _collect_spans_by_document(_find_duplicate_spans(texts_df, window_words)),
        "key",
        "left",
    )
    remove_fn = partial(_remove_spans, width=window_words)
    remainder = apply_in_blocks(
        remove_fn, REMAINDER_SCHEMA, col("text"), col("stretches")
    )
    return joined_df.select("key.doc_id", remainder.alias("rest")).select(
        "doc_id", "rest.*"
    )
