import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from countinghouse.llm.arrays import iter_slices
from countinghouse.llm.words import Words, shingle_sets
from tests.llm.made_up import make_shingles, split_words

TEXTS = st.lists(
    st.none() | st.text("aAbé\x00\u00a0 \t\n\x0b\x1c", max_size=40), max_size=6
)


@settings(deadline=None)
@given(TEXTS)
def test_hashes_match_only_for_equal_words(texts):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_words(text)]
    hashes = words.hashes().tolist()
    assert np.diff(words.bounds).tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )
    assert words.joined(np.ones(len(expected), bool)).tolist() == [
        " ".join(split_words(text)) for text in texts
    ]


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_shingle_set_sizes_match_reference(texts, shingle_size):
    lowercase_words = [split_words((text or "").replace("A", "a")) for text in texts]
    expected = [make_shingles(words, shingle_size) for words in lowercase_words]
    assert np.diff(
        shingle_sets(pa.array(texts, pa.string()), shingle_size)[1]
    ).tolist() == list(map(len, expected))


def test_slices_cover_every_row_once_with_bounded_size():
    texts = pa.array(["x" * 5000, None, "", *["y" * 300] * 20, "z" * 9000])
    batches = [texts[row_slice].tolist() for row_slice in iter_slices(texts, 2000)]
    assert [text for batch in batches for text in batch] == texts.tolist()
    assert all(sum(len(text or "") for text in batch[:-1]) <= 2000 for batch in batches)
