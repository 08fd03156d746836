"""Pipeline tests on synthetic documents, each designed to exercise a specific stage."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from carewalk.llm.queries import read
from carewalk.scratch import materialize
from tests.llm.brute_force import load_reference_tokenizer
from tests.llm.corpora import BENCHMARK_ITEMS, SYLLABLES, random_text, write_corpus
from tests.support.compare import collect_rows

CLEAN_DOCS = [
    (random_text(n, 2000 if n == 1 else 80, lang), lang)
    for n, lang in enumerate([*SYLLABLES] * 8)
]
SURROUNDING_TEXT = random_text("around", 700)
INJECTED_DOCS = {
    100: None,
    101: "12 + 34",
    102: CLEAN_DOCS[0][0].replace(" ", "\n"),
    103: f"{CLEAN_DOCS[1][0]} keit",
    104: f"{random_text('quoting', 50)} {BENCHMARK_ITEMS[0]}",
    105: f"{SURROUNDING_TEXT}. {BENCHMARK_ITEMS[0]}.",
}


def test_each_stage_removes_only_its_injected_documents(spark, tmp_path):
    documents = [
        (n, text, lang, "web", len(text)) for n, (text, lang) in enumerate(CLEAN_DOCS)
    ]
    documents += [
        documents[5],
        *((n, text, None, None, None) for n, text in INJECTED_DOCS.items()),
    ]
    data_dir = write_corpus(
        tmp_path, {"documents": documents, "benchmark": [(1, BENCHMARK_ITEMS[0])]}
    ).folder
    conflicting_cols = [
        "lang_rejected",
        "original",
        "kept",
        "fingerprint",
        "contaminated",
        "token_ids",
    ]
    input_df = read(spark, data_dir, "documents").withColumns(
        dict.fromkeys(conflicting_cols, lit("mine"))
    )

    docs_df, remaining_ids, dropped_by_stage = (
        input_df,
        sorted(row[0] for row in documents),
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir)).rows
        assert docs_df.dtypes == input_df.dtypes
        dropped_by_stage.append(remaining_ids)
        remaining_ids = sorted(row[0] for row in collect_rows(docs_df))
        for doc_id in remaining_ids:
            dropped_by_stage[-1].remove(doc_id)
    assert dropped_by_stage == [[100, 101], [5, 102], [103], [104]]

    decontaminated_row = (
        105,
        f"{SURROUNDING_TEXT}. .",
        None,
        None,
        len(SURROUNDING_TEXT) + 3,
    )
    expected = [*documents[: len(CLEAN_DOCS)], decontaminated_row]
    assert sorted(collect_rows(docs_df)) == [
        (*row, *["mine"] * len(conflicting_cols)) for row in expected
    ]

    encoded_df = corpus_pipeline.encode_tokens(spark, docs_df, data_dir).select(
        "doc_id", "token_ids"
    )
    tokenizer = load_reference_tokenizer()
    assert dict(collect_rows(encoded_df)) == {
        row[0]: tokenizer.encode(row[1]).ids for row in expected
    }


@pytest.mark.parametrize("name", ["odd_corpus", "empty_corpus"])
def test_pipeline_handles_edge_case_and_empty_tables(spark, request, name):
    corpus = request.getfixturevalue(name)
    result_df = corpus_pipeline.run(spark, corpus.folder)
    digests = [digest for (digest,) in collect_rows(result_df.select("decoded_sha256"))]
    assert result_df.columns == [
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        "token_ids",
    ]
    assert len(digests) == len(set(digests)) >= len(corpus.texts()) / 2


def test_pipeline_resumes_from_failed_stage_unless_input_changed(
    spark, tmp_path, monkeypatch
):
    calls = []

    def make_stage(name, condition):
        def apply_filter(_spark, docs_df, _data_dir):
            calls.append(name)
            return docs_df.filter(condition)

        return name, apply_filter

    def run_and_collect_ids(last_condition):
        calls.clear()
        stages = [
            make_stage("first", "doc_id != 0"),
            make_stage("last", last_condition),
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        result_df = corpus_pipeline.run_resumably(
            spark, str(tmp_path), str(tmp_path / "work")
        )
        return sorted(doc_id for (doc_id,) in collect_rows(result_df.select("doc_id")))

    def write_input(n_documents):
        write_corpus(
            tmp_path, {"documents": [(n, "a", "en", "", 1) for n in range(n_documents)]}
        )

    write_input(3)
    with pytest.raises(Exception, match="made-up failure"):
        run_and_collect_ids("assert_true(doc_id < 2, 'made-up failure') IS NULL")
    assert (run_and_collect_ids("doc_id != 1"), calls) == ([2], ["last"])
    assert (run_and_collect_ids("doc_id != 1"), calls) == ([2], [])
    write_input(4)
    assert (run_and_collect_ids("doc_id != 1"), calls) == ([2, 3], ["first", "last"])
