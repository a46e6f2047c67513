"""Test encoding and decoding against the SentencePiece library."""

import os
import random
import struct
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from slotwise.llm import jobs, piece_codec
from slotwise.llm.piece_codec import (
    decode,
    decode_block,
    encode,
    encode_block,
    piece_count,
)
from slotwise.llm.piece_model import DEFAULT_MODEL, load_piece_model, parse_piece_model
from slotwise.sources.tables import create_local_df
from tests.llm.corpus import create_documents_df, make_edge_case_rows
from tests.support import assert_rows_equal, read_rows

HYPOTHESIS_SETTINGS = settings(
    database=None, deadline=None, derandomize=True, max_examples=300
)
FRAGMENTS = [" ", "  ", " " * 13, "\r", "\n", *"▁ a aa the ing = - <s> 語 🦜".split()]
# UNK, BOS, EOS, space as both a byte token and a piece, and the UTF-8 bytes of two characters.
EDGE_CASE_TOKEN_IDS = [0, 1, 2, 35, 28705, 198, 172, 229, 153, 132]


@pytest.fixture(scope="module")
def model():
    return load_piece_model()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )


def assert_codec_matches_library(texts, model, library):
    ids = encode_block(pa.array(texts, pa.string()), model)
    assert ids.to_pylist() == [
        library.encode(text, add_bos=True, add_eos=True) for text in texts
    ]
    assert decode_block(ids, model).to_pylist() == [
        library.decode(row) for row in ids.to_pylist()
    ]


@HYPOTHESIS_SETTINGS
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_codec_matches_sentencepiece_on_arbitrary_text(model, library, texts):
    assert_codec_matches_library(texts, model, library)


@pytest.mark.parametrize("long_word", [1000, 2], ids=["in rounds", "by heap"])
def test_codec_handles_concatenated_pieces_and_repeated_characters(
    model, library, monkeypatch, long_word
):
    monkeypatch.setattr(piece_codec, "LONG_WORD", long_word)
    rng = random.Random(10)
    pieces = [library.id_to_piece(token_id) for token_id in range(259, len(library))]
    concatenated = [
        "".join(rng.choices(pieces, k=8)).replace("▁", "", rng.randint(0, 8))
        for _ in range(4000)
    ]
    runs = [f"{character * length}b" for character in " a=*.\r" for length in range(70)]
    assert_codec_matches_library(pieces + concatenated + runs, model, library)


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.lists(st.integers(0, 300) | st.sampled_from(EDGE_CASE_TOKEN_IDS)),
        min_size=1,
    )
)
def test_decode_matches_sentencepiece_on_arbitrary_ids(model, library, sequences):
    decoded = decode_block(pa.array(sequences, pa.list_(pa.int32())), model)
    assert decoded.to_pylist() == [
        library.decode(ids) if ids else "" for ids in sequences
    ]


def test_column_functions_match_sentencepiece_on_edge_cases(spark, model, library):
    docs = create_documents_df(spark, make_edge_case_rows())
    unframed_ids = encode("text", model, framed=False)
    result = docs.select(
        unframed_ids, decode(encode("text", model), model), piece_count("text", model)
    )
    expected = (library.encode(text or "") for _, text, _, _ in make_edge_case_rows())
    assert_rows_equal(
        result.toDF("ids", "decoded", "count"),
        [(ids, library.decode([1, *ids]), len(ids) + 2) for ids in expected],
    )


def test_decode_ignores_nulls_and_rejects_out_of_range_ids(spark, model):
    sequences = create_local_df(spark, [(None,), ([None, 264],)], "ids array<int>")
    assert_rows_equal(sequences.select(decode("ids", model)), [("",), ("a",)])
    with pytest.raises(ValueError, match="between 0 and 31999"):
        decode_block(pa.array([[32_000]]), model)


def test_job_digests_match_sentencepiece(spark, sample_tables, library):
    expected = []
    for row in read_rows(sample_tables, "documents"):
        ids = library.encode(row["text"], add_bos=True, add_eos=True)
        payloads = struct.pack(f"<{len(ids)}I", *ids), library.decode(ids).encode()
        expected.append(
            (row["doc_id"], len(ids), *(sha256(p).hexdigest() for p in payloads))
        )
    assert_rows_equal(jobs.tokenized_documents(spark, sample_tables), expected)


def test_rejects_non_bpe_model(library):
    # A later trainer spec overrides the first, so append a synthetic one with model type unigram.
    unigram_proto = library.serialized_model_proto() + b"\x12\x02\x18\x01"
    with pytest.raises(ValueError, match="other than BPE"):
        parse_piece_model(unigram_proto, "unigram")


def test_encodes_duplicate_texts_once(model, library, monkeypatch):
    def encode_block_spy(texts, model):
        seen_texts.extend(texts.to_pylist())
        return encode_block(texts, model)

    texts = ["the first text", "the first text", "", "another one", "the first text"]
    seen_texts = []
    monkeypatch.setattr(piece_codec, "encode_block", encode_block_spy)
    monkeypatch.setattr(piece_codec, "MERGED_AT_ONCE", 2)
    results = piece_codec._round_trip(pa.array(texts), model).to_pylist()
    assert seen_texts == ["the first text", "", "another one"]
    for text, result in zip(texts, results, strict=True):
        ids = library.encode(text, add_bos=True, add_eos=True)
        assert result == {
            "packed_ids": struct.pack(f"<{len(ids)}I", *ids),
            "decoded": text,
        }
