"""SentencePiece BPE encoding and decoding using vectorised merge rounds.

The distinct words in a block of texts are stored in one flat symbol array. Each round finds every
word's lowest pair rank with a segmented minimum, merges the leftmost such pair in all words at once
and compacts the array, until no mergeable pairs remain. Token ids match those of the SentencePiece
library. No shuffle is required.
"""

import heapq
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, coalesce

from slotwise.llm.blocks import (
    apply_in_blocks,
    to_list_array,
    lengths_to_offsets,
    to_struct_array,
)
from slotwise.llm.piece_model import (
    BYTE,
    CONTROL,
    NO_MERGE,
    NORMAL,
    SPACE_MARK,
    PieceModel,
)
from slotwise.llm.text import to_binary_array, utf8_bytes, to_valid_utf8

# Bytes of text per block. Larger blocks have a lower proportion of distinct words.
BLOCK_BYTES = 2**21
# Words per merge batch, sized so that the arrays fit in the CPU cache.
MERGED_AT_ONCE = 8192
# A word needs one round per merge, so its cost is quadratic in its length. Words with more
# characters than this use an equivalent heap-based algorithm instead.
LONG_WORD = 128
# Sentinel for a character that was merged into the symbol to its left or is out of vocabulary.
NO_SYMBOL = -1
# Decoding replaces each invalid UTF-8 byte with U+FFFD.
ESCAPED_BYTES = dict.fromkeys(range(0xDC80, 0xDD00), "�")


def _merge_rounds(
    symbols: np.ndarray, lengths: np.ndarray, model: PieceModel
) -> np.ndarray:
    """Apply BPE to words of the given ``lengths``, storing each piece at its start position."""
    size = len(symbols)
    offsets = lengths_to_offsets(lengths)
    # Index ``size`` is a sentinel neighbour for the first and last symbol of each word.
    pieces = np.append(symbols, NO_SYMBOL)
    positions = np.arange(size)
    prev_pos = np.append(positions - 1, size)
    next_pos = np.append(positions + 1, size)
    prev_pos[offsets[:-1]] = next_pos[offsets[1:] - 1] = size
    priorities = np.empty(size + 1, np.int64)
    merged_ids = np.empty(size + 1, np.int32)
    changed = positions
    while len(lengths):
        merge_indices = model.merges.get_indexer(
            pieces[changed] << 32 | pieces[next_pos[changed]]
        )
        priorities[changed] = model.merge_ranks[merge_indices] << 32 | changed
        merged_ids[changed] = model.merge_results[merge_indices]
        best_pairs = np.minimum.reduceat(
            priorities[positions], lengths_to_offsets(lengths)[:-1]
        )

        has_pair = best_pairs >> 32 != NO_MERGE
        left = best_pairs[has_pair] & 0xFFFFFFFF
        right = next_pos[left]
        pieces[left], pieces[right] = merged_ids[left], NO_SYMBOL
        next_pos[left] = successors = next_pos[right]
        prev_pos[successors] = left
        # Only the pairs adjacent to a merge need to be looked up again.
        changed = np.concatenate((prev_pos[left], left))
        positions = positions.compress(
            np.repeat(has_pair, lengths) & (pieces[positions] != NO_SYMBOL)
        )
        lengths = lengths[has_pair] - 1
    return pieces[:-1]


def _merge_by_heap(symbols: list[int], merges: dict[int, tuple[int, int]]) -> list[int]:
    """Apply the same merges as ``_merge_rounds`` to a single word in ``O(n log n)`` time."""
    size, heap = len(symbols), []
    prev_pos = list(range(-1, size))
    next_pos = list(range(1, size + 1))

    def lookup_merge(pos: int) -> tuple[int, int] | None:
        has_pair = pos >= 0 and next_pos[pos] < size
        return (
            merges.get(symbols[pos] << 32 | symbols[next_pos[pos]])
            if has_pair
            else None
        )

    def push_candidate(pos: int) -> None:
        if merge := lookup_merge(pos):
            heapq.heappush(heap, merge[0] << 32 | pos)

    for pos in range(size):
        push_candidate(pos)
    while heap:
        rank, pos = divmod(heapq.heappop(heap), 2**32)
        if (merge := lookup_merge(pos)) and merge[0] == rank:
            symbols[pos], symbols[next_pos[pos]] = merge[1], NO_SYMBOL
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            push_candidate(prev_pos[pos])
            push_candidate(pos)
    return symbols


def _apply_merges(
    symbols: np.ndarray, word_starts: np.ndarray, model: PieceModel
) -> np.ndarray:
    # Characters that are not adjacent in any piece can never merge, so split words there too.
    is_boundary = np.ones(len(symbols) + 1, bool)
    is_boundary[1:-1] = (
        model.neighbours.get_indexer(symbols[:-1] << 32 | symbols[1:]) < 0
    )
    is_boundary[word_starts] = True
    offsets = np.flatnonzero(is_boundary)
    lengths = np.diff(offsets)

    is_short = lengths <= LONG_WORD
    in_short_word = np.repeat(is_short, lengths)
    short_symbols = symbols[in_short_word]
    short_offsets = lengths_to_offsets(lengths[is_short])
    for batch_start in range(0, len(short_offsets) - 1, MERGED_AT_ONCE):
        bounds = short_offsets[batch_start : batch_start + MERGED_AT_ONCE + 1]
        short_symbols[bounds[0] : bounds[-1]] = _merge_rounds(
            short_symbols[bounds[0] : bounds[-1]], np.diff(bounds), model
        )
    symbols[in_short_word] = short_symbols
    if not is_short.all():
        ranks_and_ids = zip(model.merge_ranks.tolist(), model.merge_results.tolist())
        merges = dict(zip(model.merges.tolist(), ranks_and_ids))
        for start, end in zip(offsets[:-1][~is_short], offsets[1:][~is_short]):
            symbols[start:end] = _merge_by_heap(symbols[start:end].tolist(), merges)
    return symbols


def _encode_words(words: pa.Array, model: PieceModel) -> pa.ListArray:
    data, offsets = utf8_bytes(words)
    character_starts = np.flatnonzero(data & 0xC0 != 0x80)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    symbols = model.character_ids[
        model.characters.get_indexer(code_points.astype(np.int64))
    ]
    in_vocab = symbols != NO_SYMBOL
    pieces = _apply_merges(symbols, np.searchsorted(character_starts, offsets), model)

    # Byte fallback: an out-of-vocabulary character gets one id per byte.
    in_vocab_by_byte = np.repeat(in_vocab, np.diff(character_starts, append=len(data)))
    ids_by_byte = np.where(in_vocab_by_byte, NO_SYMBOL, model.byte_ids[data])
    ids_by_byte[character_starts[in_vocab]] = pieces[in_vocab]
    token_starts = np.flatnonzero(ids_by_byte != NO_SYMBOL)
    return to_list_array(
        np.searchsorted(token_starts, offsets), ids_by_byte[token_starts]
    )


def encode_block(
    texts: pa.Array, model: PieceModel, framed: bool = True
) -> pa.ListArray:
    """Encode each text as token ids, adding BOS and EOS ids if ``framed``."""
    data, offsets = utf8_bytes(pc.replace_substring(texts, SPACE_MARK, " "))
    if model.dummy_prefix:
        is_nonempty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][is_nonempty], ord(" "))
        offsets = offsets + lengths_to_offsets(is_nonempty)

    # A word is a run of spaces plus everything up to the next space.
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = to_binary_array(data, word_offsets).dictionary_encode()

    ids_by_word = _encode_words(words.dictionary, model).take(words.indices)
    ids = ids_by_word.values.to_numpy()
    id_offsets = ids_by_word.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)]
    if framed:
        special_ids = np.tile([model.begin_id, model.end_id], len(texts))
        ids = np.insert(ids, np.repeat(id_offsets, 2)[1:-1], special_ids)
        id_offsets = id_offsets + 2 * np.arange(len(id_offsets))
    return to_list_array(id_offsets, ids)


def decode_block(sequences: pa.Array, model: PieceModel) -> pa.Array:
    """Decode each sequence of token ids. Raise ``ValueError`` for out-of-vocabulary ids."""
    ids = sequences.flatten().to_numpy()
    id_offsets = lengths_to_offsets(pc.list_value_length(sequences))
    if len(ids) and not 0 <= ids.min() <= ids.max() < len(model.kinds):
        raise ValueError(f"Ids must lie between 0 and {len(model.kinds) - 1}")
    data, piece_offsets = utf8_bytes(model.surfaces.take(ids))
    data = data.copy()
    kinds = model.kinds[ids]
    offsets = piece_offsets[id_offsets]

    # A multi-byte character cannot continue across a control token.
    after_control = piece_offsets[1:-1][(kinds[:-1] == CONTROL) & (kinds[1:] == BYTE)]
    data[after_control[data[after_control] & 0xC0 == 0x80]] = 0xFF
    if model.dummy_prefix:
        starts = offsets[:-1][np.diff(offsets) > 0]
        first_kinds = kinds[np.searchsorted(piece_offsets, starts, side="right") - 1]
        prefixes = starts[(first_kinds == NORMAL) & (data[starts] == ord(" "))]
        data = np.delete(data, prefixes)
        offsets = offsets - np.searchsorted(prefixes, offsets)

    encoded = to_binary_array(data, offsets)
    try:
        return encoded.cast(pa.string())
    except pa.ArrowInvalid:
        escaped = (
            text.decode(errors="surrogateescape") for text in encoded.to_pylist()
        )
        return pa.array(
            [text.translate(ESCAPED_BYTES) for text in escaped], pa.string()
        )


def _round_trip(texts: pa.Array, model: PieceModel) -> pa.Array:
    # Deduplicate first, since a mix emits the copies of an upsampled document in adjacent rows.
    deduplicated = texts.dictionary_encode()
    sequences = encode_block(deduplicated.dictionary, model)
    id_bytes = sequences.values.to_numpy().astype("<u4").view(np.uint8)
    packed_ids = to_binary_array(
        id_bytes, sequences.offsets.to_numpy().astype(np.int64) * 4
    )
    results = to_struct_array(
        packed_ids=packed_ids.cast(pa.binary()), decoded=decode_block(sequences, model)
    )
    return results.take(deduplicated.indices)


def _count_tokens(texts: pa.Array, model: PieceModel) -> pa.Array:
    return pc.list_value_length(encode_block(texts, model)).cast(pa.int64())


def encode(text: Column | str, model: PieceModel, framed: bool = True) -> Column:
    """Encode the full text as token ids, with BOS and EOS if ``framed``. Treat null as empty."""
    encode_fn = partial(encode_block, model=model, framed=framed)
    return apply_in_blocks(
        encode_fn, "array<int>", to_valid_utf8(text), block_size=BLOCK_BYTES
    )


def decode(ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of token ids, skipping control and null ids. Treat a null array as empty."""
    non_null_ids = coalesce(array_compact(ids), array()).cast("array<int>")
    return apply_in_blocks(partial(decode_block, model=model), "string", non_null_ids)


def piece_count(text: Column | str, model: PieceModel) -> Column:
    """Count the tokens in a text, including BOS and EOS, without transferring the ids."""
    return apply_in_blocks(
        partial(_count_tokens, model=model),
        "long",
        to_valid_utf8(text),
        block_size=BLOCK_BYTES,
    )


def round_trip(text: Column | str, model: PieceModel) -> Column:
    """Encode and decode in one pass. Treat null as empty.

    ``packed_ids`` holds the token ids, including BOS and EOS, as little-endian unsigned 32-bit
    integers (the training shard format). ``decoded`` holds the text decoded from those ids.
    """
    return_type = "packed_ids binary, decoded string"
    round_trip_fn = partial(_round_trip, model=model)
    return apply_in_blocks(
        round_trip_fn, return_type, to_valid_utf8(text), block_size=BLOCK_BYTES
    )
