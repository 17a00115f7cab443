import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.samples import split_words
from trailtally.llm.texts import Words, iter_block_slices

TEXTS = st.lists(
    st.none() | st.text("aAbÉé\0\x1c\xa0 \t\n\x0b\x0c\r", max_size=20),
    min_size=1,
    max_size=8,
)


@given(TEXTS)
def test_splits_words_on_ascii_whitespace_only(texts):
    words = Words.of(pa.array(["not in the slice", *texts])[1:])
    decoded = [
        words.vocabulary.take(ids).to_pylist()
        for ids in np.split(words.ids, words.offsets[1:-1])
    ]
    assert decoded == [split_words(text) for text in texts]


@given(TEXTS, st.integers(1, 4))
def test_shingle_ids_and_hashes_match_iff_words_match(texts, shingle_size):
    word_lists = [split_words(text) for text in texts]
    expected = [
        tuple(w[i : i + shingle_size])
        for w in word_lists
        if w
        for i in range(max(1, len(w) - shingle_size + 1))
    ]
    words = Words.of(pa.array(texts, pa.string()))
    for codes, _ in (
        words.shingle_ids(shingle_size),
        words.shingle_hashes(shingle_size),
    ):
        assert (
            len(set(zip(codes, expected, strict=True)))
            == len(set(codes))
            == len(set(expected))
        )


def test_block_slices_cover_all_texts_without_splitting_any():
    texts = pa.array(["aa", None, "bb", "c" * 50, "", "dd", "ee", "f"])
    assert [
        texts[block_slice].to_pylist() for block_slice in iter_block_slices(texts, 4)
    ] == [
        ["aa", None, "bb"],
        ["c" * 50],
        ["", "dd", "ee"],
        ["f"],
    ]
