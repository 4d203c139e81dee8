import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pixflock.llm import arrays
from tests.llm.corpora import split_words

TEXTS = st.lists(st.text("ab \n\té\0😀", max_size=40), min_size=1, max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_words_respect_text_boundaries_and_hash_by_content(texts):
    words = arrays.TextBuffer.of(pa.array(["skipped", *texts]).slice(1)).words()
    expected = [word.encode() for text in texts for word in split_words(text)]
    assert words.column().to_pylist() == expected
    assert np.diff(words.bounds).tolist() == [len(split_words(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


def test_window_hashes_depend_on_content_and_order_but_not_offset():
    hashes = arrays.mix64(np.array([1, 2, 3, 1, 2, 3, 2, 1], np.uint64))
    actual = arrays.window_hashes(
        hashes, np.array([0, 3, 5, 0]), np.array([3, 6, 8, 2])
    )
    assert actual[0] == actual[1] and len(set(actual)) == 3


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 2**62), max_size=5), max_size=5))
def test_integers_round_trip_through_varint_and_packed_encodings(groups):
    values = np.array(sum(groups, []), np.int64)
    bounds = arrays.counts_to_bounds([len(group) for group in groups])
    decoded, decoded_bounds = arrays.decode_varints(
        arrays.encode_varints(values, bounds)
    )
    assert (
        decoded.tolist() == values.tolist()
        and decoded_bounds.tolist() == bounds.tolist()
    )
    assert arrays.unpack(arrays.pack(-values)).tolist() == (-values).tolist()


def test_slicing_by_bytes_preserves_rows(monkeypatch):
    monkeypatch.setattr(arrays, "SLICE_BYTES", 10)
    texts = ["abc", "", "x" * 50, "abcdefgh", "abcdefgh", ""]
    slices = [
        batch["text"].to_pylist()
        for batch in arrays.slice_batches_by_bytes([pa.record_batch({"text": texts})])
    ]
    assert sum(slices, []) == texts and len(slices) > 1
