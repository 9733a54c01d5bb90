import numpy as np
import pyarrow as pa
import pytest

from foliospark.llm import arrays
from tests.llm.corpus import generate_prose


@pytest.mark.parametrize(
    "texts",
    [[], ["", " "], [" " * 90, generate_prose(1, 30), "", generate_prose(2, 50)]],
)
def test_split_words_shares_vocabulary_across_slices(monkeypatch, texts):
    monkeypatch.setattr(arrays, "SLICE_BYTES", 64)
    words = arrays.split_words(pa.array(texts, pa.string()))
    expected = [text.encode().lower().split() for text in texts]
    expected_flat = [word for text in expected for word in text]
    assert words.vocabulary.to_pylist() == list(dict.fromkeys(expected_flat))
    assert words.vocabulary.take(words.codes).to_pylist() == expected_flat
    assert words.counts().tolist() == list(map(len, expected))


def test_varint_packing_round_trips():
    values = np.array([0, 127, 128, 2**14, 3, 2**63 - 1, -1, -(2**63), 1])
    blobs = arrays.pack_varint_segments(values, np.array([0, 2, 2, 5, 9]))
    assert [arrays.unpack_varints(blob).tolist() for blob in blobs] == [
        segment.tolist() for segment in np.split(values, [2, 2, 5])
    ]
