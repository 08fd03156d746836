import itertools
import json
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from carewalk.llm import bpe
from carewalk.llm.presplit import pretokenize
from carewalk.llm.queries import load_standard_tokenizer
from carewalk.llm.token_automaton import START_STATE, compile_merges
from tests.llm.brute_force import load_reference_tokenizer
from tests.support.compare import collect_rows

BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}
EDGE_CASE_FRAGMENTS = [
    *" '\n\u3000\xa0\x1c1!é😀stdm",
    "  ",
    "re",
    "ll",
    "ve",
    "aaa",
    "--",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return load_standard_tokenizer()


@pytest.fixture(scope="module")
def library():
    return load_reference_tokenizer()


def random_merges(seed):
    """Generate a vocabulary and BPE merges over two letters, including unreachable merges."""
    rng = random.Random(seed)
    tokens = [b"a", b"b"]
    merges = []
    while len(merges) < 9:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) < 7:
            tokens.append(left + right)
            merges.append((left, right))
    return BYTE_VOCAB | {token: 256 + n for n, token in enumerate(tokens[2:])}, merges


def apply_merges_naively(word, merges):
    tokens = [bytes([byte]) for byte in word]
    for merge in merges:
        for i in range(len(tokens)):
            if tuple(tokens[i : i + 2]) == merge:
                tokens[i : i + 2] = [b"".join(merge)]
    return tokens


@pytest.mark.parametrize("seed", range(12))
def test_automaton_encoding_and_acceptance_match_naive_bpe(seed):
    vocab, merges = random_merges(seed)
    automaton = compile_merges(vocab, merges)

    words = [
        bytes(word)
        for size in range(1, 9)
        for word in itertools.product(b"ab", repeat=size)
    ]
    data = np.frombuffer(b"".join(words), np.uint8)
    offsets = np.cumsum([0, *map(len, words)])
    tokens, token_offsets = automaton.encode(data, offsets)
    for word, actual in zip(words, np.split(tokens, token_offsets[1:-1]), strict=True):
        assert [automaton.labels[token] for token in actual] == apply_merges_naively(
            word, merges
        )

    for labels in itertools.product([b"a", b"b", *map(b"".join, merges)], repeat=3):
        path = np.array([vocab[label] for label in labels])
        accepted = automaton.has_arc(
            np.append(START_STATE, automaton.targets[path[:-1]]), path
        ).all()
        assert accepted == (
            apply_merges_naively(b"".join(labels), merges) == list(labels)
        )


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_token_ids_match_reference_tokenizer(tokenizer, library, texts):
    actual = [
        ids.tolist() for ids in tokenizer.token_ids([text.encode() for text in texts])
    ]
    assert actual == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_pretokenize_matches_reference_across_code_points(tokenizer, library):
    code_points = itertools.chain(range(0xD800), range(0xE000, 0x20000))
    text = "".join(f"a{chr(cp)}1{chr(cp)}!{chr(cp)}\n" for cp in code_points)
    expected = [
        text[a:b].encode() for _, (a, b) in library.pre_tokenizer.pre_tokenize_str(text)
    ]
    assert pretokenize([text.encode()], tokenizer.classes)[0].to_pylist() == expected


def test_round_trip_preserves_text_with_conflicting_column_names(docs, tokenizer):
    texts = [None, "", "".join(EDGE_CASE_FRAGMENTS), " " * 3000]
    input_df = docs(texts).withColumns({"token_ids": lit("old"), "decoded": lit(0)})
    decoded = bpe.decode(bpe.encode(input_df, tokenizer), tokenizer).select("decoded")
    assert collect_rows(decoded) == [(text or "",) for text in texts]


def test_decoding_edge_case_ids_matches_reference(spark, tokenizer, library):
    partial_char_ids = library.encode("😀").ids[:1]
    id_lists = [
        None,
        [],
        [64, None, -5, 50_257, 10**6, 65],
        [*partial_char_ids, 64, 50_256],
    ]
    df = spark.createDataFrame([*zip(id_lists)], "token_ids array<int>").coalesce(1)
    expected = ["", "", "ab", library.decode(id_lists[3], skip_special_tokens=False)]
    assert collect_rows(bpe.decode(df, tokenizer).select("decoded")) == [*zip(expected)]


def test_rejects_merge_of_tokens_not_yet_defined():
    with pytest.raises(ValueError, match="earlier ones"):
        compile_merges(
            BYTE_VOCAB | {b"abc": 256, b"ab": 257}, [(b"ab", b"c"), (b"a", b"b")]
        )


def test_rejects_tokenizer_with_normalizer(library, tmp_path):
    config = json.loads(library.to_str()) | {"normalizer": {"type": "Lowercase"}}
    (tmp_path / "tokenizer.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="plain byte-level"):
        bpe.load_tokenizer(tmp_path / "tokenizer.json")
