from __future__ import annotations

import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from arrears.llm import queries, recipe, tokens
from arrears.llm.packing import assemble_sequences, pack
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_text,
)

EDGE_CASE_FRAGMENTS = [
    " ",
    "\n",
    "\x0b",
    "\x1c",
    "\u0085",
    "́",
    "Σ",
    "'s",
    "1",
    ".",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(recipe.load_vocabulary().path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_texts(*texts):
    return tokens.encoder(recipe.load_vocabulary())(
        pa.array(texts, pa.binary())
    ).to_pylist()


@settings(deadline=None, database=None, max_examples=300)
@given(
    pieces=st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS)
        | st.text(max_size=3)
        | st.text("aBst .,?'")
    )
)
def test_per_word_encoding_matches_reference_tokenizer(ids_of, pieces):
    texts = ["".join(pieces), *pieces]
    assert encode_texts(*texts) == [
        tokens.pack_token_ids(ids_of(text)) for text in texts
    ]


def test_full_word_cache_does_not_change_token_ids(ids_of, monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_WORDS", 8)
    for text in (
        generate_text(1, 200),
        generate_text(1, 300),
        generate_text(2, 5),
        generate_text(2, 9),
    ):
        assert encode_texts(text) == [tokens.pack_token_ids(ids_of(text))]


def test_invalid_utf8_decodes_to_replacement_characters(ids_of):
    # The input is intentionally invalid UTF-8.
    assert encode_texts(b"One\xff two. \xc3") == [
        tokens.pack_token_ids(ids_of("One\ufffd two. \ufffd"))
    ]


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer():
    vocabulary = recipe.load_vocabulary()
    with pytest.raises(ValueError, match="white space"):
        tokens.encoder(
            replace(
                vocabulary, path=vocabulary.path.replace("word_bpe_49k", "byte_bpe_50k")
            )
        )


def test_packing_fills_sequences_and_round_trips_documents(spark, ids_of):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(0, 3_000),
                *(generate_text(n, n) for n in range(40)),
            ]
        )
    )
    rows = [*texts.items(), (9, texts[9]), (None, "no id")]
    packed_df = pack(documents(spark, rows), recipe.load_vocabulary(), 64)
    assert "Exchange hashpartitioning" not in get_physical_plan(packed_df)

    sequences = sorted(assemble_sequences(packed_df, 64, pad_id=7).collect())
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    unpacked = []
    for sequence in sequences:
        token_ids = np.frombuffer(sequence.ids, "<u4").tolist()
        num_tokens = 0
        for offset, length, doc_id, start in sequence.boundaries:
            unpacked += [(doc_id, [])] if start == 0 else []
            assert (offset, doc_id, start) == (
                num_tokens,
                unpacked[-1][0],
                len(unpacked[-1][1]),
            )
            unpacked[-1][1].extend(token_ids[offset : offset + length])
            num_tokens += length
        assert token_ids[num_tokens:] == [7] * (64 - num_tokens) and (
            num_tokens == 64 or sequence is sequences[-1]
        )
    expected = [(doc_id, [*ids_of(text), 2]) for doc_id, text in rows]
    assert sorted(unpacked, key=repr) == sorted(expected, key=repr)


def test_empty_input_returns_no_rows(spark):
    assert pack(documents(spark, []), recipe.load_vocabulary(), 64).isEmpty()


def test_packed_document_checksums_match_token_ids(spark, data_dir, ids_of):
    input_dir = data_dir / "sf0.001"
    docs = pq.read_table(input_dir / "documents.parquet").to_pylist()
    tokens_by_doc = {doc["doc_id"]: [*ids_of(doc["text"]), 2] for doc in docs}
    chunks = queries.packed_documents(spark, str(input_dir)).collect()
    assert sum(chunk.length for chunk in chunks) == sum(
        map(len, tokens_by_doc.values())
    )
    for chunk in chunks:
        chunk_tokens = tokens_by_doc[chunk.doc_id][
            chunk.start : chunk.start + chunk.length
        ]
        assert chunk.ids_crc32 == zlib.crc32(np.array(chunk_tokens, "<u4").tobytes())
        assert (
            chunk.doc_tokens == len(tokens_by_doc[chunk.doc_id])
            and chunk.offset + chunk.length <= 4096
        )
