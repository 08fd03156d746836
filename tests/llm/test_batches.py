import subprocess
import sys

import numpy as np
from pyspark import cloudpickle
from pyspark.sql.functions import create_map, lit

from carewalk.llm import batches, samples
from carewalk.llm.words import split_words, token_hashes, word_array, word_bounds
from tests.llm import brute_force as brute
from tests.llm.corpora import EDGE_CASE_TEXTS
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.plans import get_physical_plan


def with_sizes(df):
    return batches.annotate(df, "text", lambda texts: zip(map(len, texts)), "size long")


def test_annotate_overwrites_same_name_columns_and_preserves_others(docs):
    extra_columns = {"SIZE": lit("old"), "a.b": create_map(lit(1), lit(2))}
    annotated = with_sizes(docs(["é", None]).withColumns(extra_columns))
    assert annotated.columns == ["doc_id", "text", "size", "a.b"]
    assert_same_rows(annotated, [(0, "é", 2, [(1, 2)]), (1, None, 0, [(1, 2)])])


def test_filter_on_added_column_evaluates_udf_once_without_shuffle(docs):
    plan = get_physical_plan(with_sizes(docs(["a"])).filter("size > 0"))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    malformed = spark.sql("SELECT CAST(X'61FF' AS STRING) AS text")
    assert collect_rows(malformed.select(batches.to_utf8("text"))) == [
        ("a\ufffd".encode(),)
    ]


def test_sum_over_partitions_with_small_block_size_and_fan_in(docs, monkeypatch):
    monkeypatch.setattr(batches, "BLOCK_SIZE", 3)
    monkeypatch.setattr(batches, "FAN_IN", 2)

    def count_lengths(chunks):
        return np.bincount(
            [len(text) for texts in chunks for text in texts], minlength=10
        )

    df = docs(["x" * size for size in (0, 1, 1, 9, 9, 9, 2)]).repartition(5)
    total = batches.sum_over_partitions(df, "text", count_lengths, 10, np.int64)
    assert total.tolist() == [1, 2, 1, 0, 0, 0, 0, 0, 0, 3]


def test_pickled_task_runs_without_package_installed(tmp_path):
    script = (
        "import pickle, sys; sys.modules['carewalk'] = None; "
        "print(pickle.load(sys.stdin.buffer)([b'a, b'])[1])"
    )
    task = cloudpickle.dumps(token_hashes)
    stdout = subprocess.check_output(
        [sys.executable, "-c", script], input=task, cwd=tmp_path
    )
    assert stdout.strip() == b"[3]"


def test_spark_and_python_word_tokenization_match(docs):
    expected = [brute.words(text) for text in EDGE_CASE_TEXTS]
    assert [
        words
        for (words,) in collect_rows(docs(EDGE_CASE_TEXTS).select(word_array("text")))
    ] == expected
    for text, words in zip(
        ((text or "").encode() for text in EDGE_CASE_TEXTS), expected
    ):
        assert [word.decode() for word in split_words(text)] == words
        assert [
            text[start:end].lower() for start, end in word_bounds(text)
        ] == split_words(text)


def test_token_hash_depends_only_on_lowercased_token():
    hashes, lengths = token_hashes([b"ab, BA!! ab", b"", b"ba", b" \n"])
    assert lengths.tolist() == [5, 0, 1, 0]
    assert [hashes.tolist().index(value) for value in hashes] == [0, 1, 2, 3, 0, 2]


def test_uniform_sample_is_bounded_and_independent_of_partitioning(spark):
    first, second = (
        collect_rows(samples.uniform_sample(spark.range(0, 5000, 1, n), "id", 70))
        for n in (1, 7)
    )
    assert first == second and len(first) == 70
    assert samples.uniform_sample(spark.range(60), "id", 70).count() == 60


def test_balanced_sample_keeps_all_minority_class_rows(spark):
    df = spark.range(5000).selectExpr("id", "if(id < 5, 'rare', 'common') AS label")
    counts = samples.balanced_sample(df, "id", "label", 50).groupBy("label").count()
    assert_same_rows(counts, [("rare", 5), ("common", 45)])
