import json
from collections import Counter
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pixflock.bounded import create_small_dataframe
from pixflock.llm import arrays, queries
from pixflock.llm.bpe import decode_ids, encode_texts
from pixflock.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from pixflock.llm.tokens import Encoder, encoder_for, read_tokenizer
from tests.llm.corpora import collect_multiset, documents, edge_case_rows, make_text

PARTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u1680\u180e\u2003\u2028\u3000\u0301aZΣİ1.é日😀'",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
]
read_cached_tokenizer = cache(read_tokenizer)


@cache
def library(name):
    return Tokenizer.from_str(read_cached_tokenizer(name))


def reference_token_ids(text, name=BYTE_TOKENIZER):
    return np.array(
        library(name).encode(text or "", add_special_tokens=False).ids, "<u4"
    )


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from(PARTS), max_size=25).map("".join), max_size=5))
def test_per_word_encoding_matches_reference(name, texts):
    ids, bounds = encoder_for(read_cached_tokenizer(name)).encode(
        arrays.TextBuffer.of(pa.array(texts, pa.string()))
    )
    actual = [ids[start:end].tolist() for start, end in zip(bounds, bounds[1:])]
    assert actual == [reference_token_ids(text, name).tolist() for text in texts]


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_latin_character_encoding_matches_reference(name):
    text = " ".join(f"{char} a{char}B, {char}?!" for char in map(chr, range(0x250)))
    ids, _ = encoder_for(read_cached_tokenizer(name)).encode(
        arrays.TextBuffer.of(pa.array([text]))
    )
    assert ids.tolist() == reference_token_ids(text, name).tolist()


def test_word_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr("pixflock.llm.tokens.REMEMBERED_WORDS", 30)
    encoder = Encoder(read_cached_tokenizer(BYTE_TOKENIZER))
    for text in (make_text(seed, 100, vocabulary=200) for seed in range(4)):
        assert (
            encoder.encode(arrays.TextBuffer.of(pa.array([text])))[0].tolist()
            == reference_token_ids(text).tolist()
        )


@pytest.mark.parametrize("chunk_bytes", [3, 512])
def test_edge_cases_match_reference_regardless_of_chunk_size(
    spark, chunk_bytes, no_broadcasts
):
    noise = "".join(np.random.default_rng(0).choice(PARTS, 3000))
    rows = [*edge_case_rows(), (100, noise), (101, noise[7:])]
    encoded_df = encode_texts(
        documents(spark, rows, clashing=True),
        read_cached_tokenizer(BYTE_TOKENIZER),
        chunk_bytes,
        True,
    )
    expected = Counter(
        (doc_id, reference_token_ids(text).tobytes(), text or "")
        for doc_id, text in rows
    )
    assert collect_multiset(encoded_df, "doc_id", "ids", "decoded") == expected


def test_reuses_shared_passage_at_different_offsets_but_not_unique_text(spark):
    passage = make_text(1, 3000)
    rows = [
        (1, f"{make_text(2, 11)} {passage}"),
        (2, f"{make_text(3, 70)}\n{passage} end"),
        (3, make_text(4, 3000)),
    ]
    encoded_df = encode_texts(
        documents(spark, rows), read_cached_tokenizer(BYTE_TOKENIZER)
    )
    reused_bytes = dict(encoded_df.select("doc_id", "reused_bytes").collect())
    assert (
        reused_bytes[1] == reused_bytes[2] > 0.8 * len(passage) and reused_bytes[3] == 0
    )


def test_empty_input_returns_no_rows(no_docs):
    assert (
        decode_ids(
            encode_texts(no_docs, read_cached_tokenizer(BYTE_TOKENIZER)),
            read_cached_tokenizer(BYTE_TOKENIZER),
        ).count()
        == 0
    )


def test_decoding_arbitrary_ids_matches_reference(spark):
    rng = np.random.default_rng(0)
    sequences = [np.arange(50_300), *(rng.integers(0, 300, size) for size in range(40))]
    rows = [
        (doc_id, ids.astype("<u4").tobytes()) for doc_id, ids in enumerate(sequences)
    ] + [(None, None)]
    decoded_df = decode_ids(
        create_small_dataframe(spark, rows, "doc_id bigint, ids binary"),
        read_cached_tokenizer(BYTE_TOKENIZER),
    )
    expected = {
        doc_id: library(BYTE_TOKENIZER).decode(ids, skip_special_tokens=False)
        for doc_id, ids in enumerate(sequences)
    }
    assert dict(decoded_df.collect()) == expected | {None: ""}


def test_rejects_unsupported_tokenizers(no_docs, tmp_path):
    with pytest.raises(ValueError, match="byte-level"):
        encode_texts(no_docs, read_cached_tokenizer(WORD_TOKENIZER))
    (tmp_path / "whole.json").write_text(
        json.dumps(
            json.loads(read_cached_tokenizer(BYTE_TOKENIZER)) | {"pre_tokenizer": None}
        )
    )
    with pytest.raises(ValueError, match="across words"):
        read_tokenizer("whole.json", str(tmp_path))


def test_bpe_round_trip_query_matches_reference(spark, data_dir, given_rows):
    encoded = (
        (doc_id, reference_token_ids(text), (text or "").encode())
        for doc_id, text in given_rows
    )
    expected = Counter(
        (doc_id, len(ids), sha256(ids).hexdigest(), sha256(text).hexdigest())
        for doc_id, ids, text in encoded
    )
    assert (
        collect_multiset(queries.bpe_round_trip(spark, data_dir).drop("reused_bytes"))
        == expected
    )
