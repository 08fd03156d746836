"""Tests that chunked processing matches whole-text processing and uses bounded memory."""

import tracemalloc
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carewalk.llm import bpe, language, simhash
from carewalk.llm.batches import SLICE_BYTES, split_text_chunks
from carewalk.llm.decontamination import find_contamination
from carewalk.llm.queries import load_standard_tokenizer
from carewalk.llm.words import split_words, token_hashes
from tests.llm import brute_force as brute
from tests.llm.corpora import SCHEMAS, random_text
from tests.support.compare import collect_rows

LONG_TEXT = random_text("long", 180_000, "fr")


@pytest.fixture(scope="module")
def library():
    return brute.load_reference_tokenizer()


@pytest.fixture(scope="module")
def model():
    rng = np.random.default_rng(0)
    embeddings = rng.normal(size=(2**17, 4))
    output_weights = rng.normal(size=(4, 2))
    return language.LanguageModel(["one", "other"], embeddings, output_weights)


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(text=st.text("aΣs1'.😀  \n\t\x1c\x85\xa0\u3000"), size=st.integers(1, 6))
def test_chunk_boundaries_never_split_tokens(library, text, size):
    chunks = list(split_text_chunks(text.encode(), size))
    assert b"".join(chunks) == text.encode() and all(
        len(chunk) >= size for chunk in chunks[:-1]
    )
    for tokenize in (
        bytes.split,
        split_words,
        lambda chunk: library.encode(chunk.decode()).ids,
    ):
        assert [token for chunk in chunks for token in tokenize(chunk)] == tokenize(
            text.encode()
        )
    subwords = np.concatenate([*map(language.subwords, chunks)])
    assert Counter(subwords) == Counter(language.subwords(text.encode()))


@pytest.mark.parametrize("shingle_words", [1, 3, 4, 5])
def test_shingles_span_chunk_boundaries(docs, shingle_words):
    text = (" " * SLICE_BYTES).join(["", "One", "two", "three", "four"])
    actual = simhash.add_fingerprints(docs([text]), shingle_words).first().fingerprint
    assert actual % 2**64 == brute.fingerprint(text, shingle_words)


def test_tokens_are_counted_per_document():
    hashes, lengths = token_hashes([b"a b", LONG_TEXT.encode(), b"", b"c."])
    assert lengths.tolist() == [2, len(LONG_TEXT.split()), 0, 2]
    assert len(set(zip(hashes[2:], LONG_TEXT.split()))) == len(set(LONG_TEXT.split()))


def test_chunked_encoding_matches_whole_text_encoding(docs, library):
    texts = ["short", f"{LONG_TEXT}<|endoftext|> it's", ""]
    assert len(LONG_TEXT.encode()) > bpe.ENCODING_SLICE_BYTES
    result_df = bpe.round_trip(docs(texts), load_standard_tokenizer()).select(
        "token_ids", "decoded"
    )
    assert collect_rows(result_df) == [
        (library.encode(text).ids, text) for text in texts
    ]


def test_removes_contaminated_passage_spanning_two_chunks(docs, frame):
    prefix = "x " * (SLICE_BYTES // 2 - 3)
    benchmark_df = frame([(1, "one two three four")], SCHEMAS["benchmark"])
    result_df = find_contamination(
        docs([f"{prefix}one two three four y"]), benchmark_df
    )
    assert collect_rows(result_df.select("n_words", "n_hit", "clean_text")) == [
        (SLICE_BYTES // 2 + 2, 4, f"{prefix} y")
    ]


def test_language_identification_uses_all_chunks(model):
    exp_logits = np.exp(model.logits([language.subwords(LONG_TEXT.encode())]))
    assert model.identify(LONG_TEXT.encode())[1] == pytest.approx(
        exp_logits.max() / exp_logits.sum()
    )


def test_subwords_are_sampled_evenly_across_training_text():
    text = b"a " * 3 * SLICE_BYTES + b"b " * SLICE_BYTES
    n_subwords, sample = language._sample_subwords(text, 100)
    assert (n_subwords, len(sample)) == (len(language.subwords(text)), 100)
    assert np.isin(sample, language.subwords(b"b")).sum() == pytest.approx(25, abs=1)


def test_peak_memory_is_a_small_multiple_of_text_size(model):
    text = f"{LONG_TEXT} ".encode() * 4
    for func in (
        model.identify,
        lambda t: token_hashes([t]),
        lambda t: simhash._compute_simhash(t, 3),
    ):
        tracemalloc.start()
        func(text)
        peak_bytes = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak_bytes < 6 * len(text)
