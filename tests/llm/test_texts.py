import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from martshift.llm.texts import slices, word_hashes
from tests.llm.corpora import split_words

TEXT_FRAGMENTS = st.sampled_from(
    ["a", "A", "é", "É", "\x00", " ", "\n", "\x0b", " ", "seven77", "long" * 15]
)
TEXTS = st.lists(st.none() | st.lists(TEXT_FRAGMENTS).map("".join), max_size=8)


@given(TEXTS)
@settings(database=None, deadline=None)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes = word_hashes(pa.array(["skipped", *texts], pa.string())[1:])
    words = [split_words(text) for text in texts]
    assert hashes.lengths.tolist() == list(map(len, words))
    pairs = set(zip(hashes.values.tolist(), sum(words, [])))
    assert (
        len(pairs)
        == len({word_hash for word_hash, _ in pairs})
        == len({word for _, word in pairs})
    )


@given(TEXTS, st.integers(1, 100))
@settings(database=None, deadline=None)
def test_slices_cover_each_row_once(texts, max_bytes):
    chunks = [
        texts[row_slice]
        for row_slice in slices(pa.array(texts, pa.string()), max_bytes)
    ]
    assert all(chunks) and sum(chunks, []) == texts
