"""Tests for word hashing, using per-text splitting as the reference."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from waypulse.llm.arrays import hash_words

TEXT_STRATEGY = st.lists(
    st.sampled_from([*"aAbÉé\0\x08\x0e\x1c\xa0 \t\n\r", "a" * 7, "a" * 30]), max_size=25
).map("".join)


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(st.lists(st.none() | TEXT_STRATEGY, max_size=8))
def test_hashes_are_equal_iff_words_are_equal(texts):
    words_per_text = [(text or "").encode().lower().split() for text in texts]
    hashes, offsets = hash_words(pa.array(["skipped", *texts], pa.string())[1:])
    assert np.diff(offsets).tolist() == list(map(len, words_per_text))
    words = sum(words_per_text, [])
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))
