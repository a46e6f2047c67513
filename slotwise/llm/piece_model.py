"""Parse a SentencePiece BPE model file into flat lookup tables for vectorised tokenisation."""

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁"

# Field numbers and enum values from the SentencePiece model protobuf schema.
MODEL_PIECE, MODEL_TRAINER, MODEL_NORMALIZER, MODEL_DENORMALIZER = 1, 2, 3, 5
PIECE_TEXT, PIECE_SCORE, PIECE_KIND = 1, 2, 3
ALGORITHM, SPACE_AS_SUFFIX, BYTE_FALLBACK = 3, 24, 35
BEGIN_ID, END_ID, UNKNOWN_SURFACE = 41, 42, 44
CHARACTER_MAP, DUMMY_PREFIX, SQUEEZE_SPACES, ESCAPE_SPACES = 2, 3, 4, 5
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
BPE = 2

NO_MERGE = 2**31 - 1


@dataclass(frozen=True, eq=False)
class PieceModel:
    """Lookup tables for a model. Id pairs are packed into one integer as ``left << 32 | right``.

    ``character_ids``, ``merge_ranks`` and ``merge_results`` are aligned with their index and end
    with a sentinel entry, which a failed lookup (-1) selects.
    """

    version: str
    characters: pd.Index
    character_ids: np.ndarray
    neighbours: pd.Index
    merges: pd.Index
    merge_ranks: np.ndarray
    merge_results: np.ndarray
    byte_ids: np.ndarray
    kinds: np.ndarray
    surfaces: pa.Array
    begin_id: int
    end_id: int
    dummy_prefix: bool


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value, start = 0, pos
        while True:
            value |= (message[pos] & 0x7F) << 7 * (pos - start)
            pos += 1
            if message[pos - 1] < 0x80:
                return value

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            length = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield field_number, message[pos : pos + length]
            pos += length


def _require_supported(
    sections: dict[int, dict], kinds: list[int], vocab: dict[str, int]
) -> None:
    trainer = sections[MODEL_TRAINER]
    normalizer = sections[MODEL_NORMALIZER]
    unsupported = {
        "an algorithm other than BPE": trainer.get(ALGORITHM) != BPE,
        "no byte fallback": not trainer.get(BYTE_FALLBACK),
        "no begin or end id": max(trainer.get(BEGIN_ID, 1), trainer.get(END_ID, 2))
        >= len(kinds),
        "normalisation rules": normalizer.get(CHARACTER_MAP)
        or sections.get(MODEL_DENORMALIZER, {}).get(CHARACTER_MAP),
        "other white space handling": normalizer.get(SQUEEZE_SPACES, 1)
        or not normalizer.get(ESCAPE_SPACES, 1)
        or trainer.get(SPACE_AS_SUFFIX),
        "user-defined or unused pieces": set(kinds) - {NORMAL, UNKNOWN, CONTROL, BYTE},
        "pieces that span words": any(" " in text.lstrip(" ") for text in vocab),
        "pieces with unlisted characters": not {" ", *"".join(vocab)} <= vocab.keys(),
    }
    if found := [feature for feature, is_used in unsupported.items() if is_used]:
        raise ValueError(
            f"Cannot code exactly with a model that has {', '.join(found)}"
        )


def parse_piece_model(content: bytes, name: str) -> PieceModel:
    """Parse a byte-fallback BPE model, rejecting any whose output cannot be reproduced exactly."""
    messages = [
        (field_number, dict(_iter_protobuf_fields(value)))
        for field_number, value in _iter_protobuf_fields(content)
    ]
    sections = dict(messages)
    pieces = [m for field_number, m in messages if field_number == MODEL_PIECE]
    texts = [piece[PIECE_TEXT].decode().replace(SPACE_MARK, " ") for piece in pieces]
    scores = [
        struct.unpack("<f", piece.get(PIECE_SCORE, bytes(4)))[0] for piece in pieces
    ]
    kinds = [piece.get(PIECE_KIND, NORMAL) for piece in pieces]
    vocab = {
        text: piece_id
        for piece_id, text in enumerate(texts)
        if kinds[piece_id] == NORMAL
    }
    _require_supported(sections, kinds, vocab)
    trainer = sections[MODEL_TRAINER]

    characters = {
        ord(text): piece_id for text, piece_id in vocab.items() if len(text) == 1
    }
    neighbours = {
        vocab[left] << 32 | vocab[right]
        for text in vocab
        for left, right in pairwise(text)
    }
    merges = {
        vocab[text[:split]] << 32 | vocab[text[split:]]: piece_id
        for text, piece_id in vocab.items()
        for split in range(1, len(text))
        if text[:split] in vocab and text[split:] in vocab
    }
    # Pieces with equal scores share a rank, so ties are merged leftmost first.
    ranks = np.unique(np.negative(scores), return_inverse=True)[1]

    def decode_piece(text: str, kind: int) -> bytes:
        if kind == BYTE:
            return bytes([int(text.strip("<>"), 16)])
        if kind == UNKNOWN:
            return trainer.get(UNKNOWN_SURFACE, " ⁇ ".encode())
        return b"" if kind == CONTROL else text.encode()

    return PieceModel(
        version=f"{name}@{sha256(content).hexdigest()[:12]}",
        characters=pd.Index(list(characters), dtype=np.int64),
        character_ids=np.array([*characters.values(), -1]),
        neighbours=pd.Index(sorted(neighbours), dtype=np.int64),
        merges=pd.Index(list(merges), dtype=np.int64),
        merge_ranks=np.append(ranks[list(merges.values())], NO_MERGE),
        merge_results=np.array([*merges.values(), -1], np.int32),
        byte_ids=np.array(
            [texts.index(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        ),
        kinds=np.array(kinds, np.int8),
        surfaces=pa.array(map(decode_piece, texts, kinds), pa.large_binary()),
        begin_id=trainer.get(BEGIN_ID, 1),
        end_id=trainer.get(END_ID, 2),
        dummy_prefix=bool(sections[MODEL_NORMALIZER].get(DUMMY_PREFIX, 1)),
    )


def load_piece_model(path: str | None = None) -> PieceModel:
    """Load a model file, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``.

    Only the submitting machine needs the file; the lookup tables are serialised with the tasks.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Give the path of a SentencePiece model, or set TOKENIZER_DIR")
    model_path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    return parse_piece_model(model_path.read_bytes(), model_path.stem)
