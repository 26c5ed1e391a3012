import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from fitloom.llm.text_arrays import Texts, dictionary_encode_words, iter_text_slices

TEXTS = st.lists(
    st.none() | st.text("ab \t\n\x0b\x0c\r\x00\x1f\xa0é😀", max_size=40), max_size=6
)


@settings(database=None, deadline=None)
@given(TEXTS)
def test_word_spans_and_dictionary_encoding_yield_same_words(texts):
    strings = pa.array(["skipped", *texts], pa.string())[1:]
    expected = [(text or "").encode().split() for text in texts]
    batch = Texts.of(strings)
    spans = batch.words()
    words = [
        batch.data[start:end].tobytes() for start, end in zip(spans.starts, spans.ends)
    ]
    assert [
        words[start:end] for start, end in zip(spans.bounds, spans.bounds[1:])
    ] == expected
    vocabulary, codes, bounds = dictionary_encode_words(strings)
    assert (
        vocabulary.take(codes).cast(pa.binary()).to_pylist() == words
        and bounds.tolist() == spans.bounds.tolist()
    )
    hashes = batch.hashes(spans).tolist()
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


def test_slices_cover_all_texts_and_split_after_oversized_text():
    texts = pa.array(["x" * 4, None, "x" * 50, "x" * 4, "x" * 4, ""])
    assert [(rows.start, rows.stop) for rows in iter_text_slices(texts, 10)] == [
        (0, 3),
        (3, 5),
        (5, 6),
    ]
