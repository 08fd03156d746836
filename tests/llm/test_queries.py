"""Every text query against its SQL, a brute-force version or its held-out accuracy."""

import math
import struct
import zlib
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import numpy as np
import pytest

from carewalk.llm import __main__ as cli
from carewalk.llm import queries, queries_sql
from tests.llm import brute_force as brute
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.large_data import large_data_paths


def is_in_fold(doc_id, n_folds, fold):
    return (
        None if doc_id is None else zlib.crc32(str(doc_id).encode()) % n_folds == fold
    )


def url_verdicts(rows, corpus):
    expected = []
    for page_id, url in corpus.rows("SELECT page_id, url FROM pages"):
        host, path = brute.split_host_and_path(url)
        fitting = [
            rule.host + rule.path
            for rule in queries.URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        expected.append((page_id, host, path, max(fitting, key=len, default=None)))
    assert_same_rows([row[:4] for row in rows], expected)
    ruled = {rule.host + rule.path: rule.verdict for rule in queries.URL_RULES}
    for *_, rule, verdict, score in rows:
        assert verdict == ruled.get(rule, "block" if score > 0.5 else "allow")


def pseudo_likelihoods(rows, corpus):
    has_tokens = [
        (doc_id, bool(text.encode().split())) for doc_id, text in corpus.texts()
    ]
    assert_same_rows(
        [(doc_id, n_tokens > 0) for doc_id, n_tokens, *_ in rows], has_tokens
    )
    for _, n_tokens, log_likelihood, perplexity in rows:
        if n_tokens:
            assert 1 < perplexity == pytest.approx(math.exp(-log_likelihood / n_tokens))
        else:
            assert (log_likelihood, perplexity) == (0, None)


def secret_findings(rows, corpus):
    expected = []
    for doc_id, text in corpus.texts():
        found = brute.find_baseline_secrets(text)
        counts = [
            sum(kind == name for kind, *_ in found)
            for name in ("assign", "access", "hex")
        ]
        listed = ",".join(f"{kind}:{start}:{end}" for kind, start, end in found)
        expected.append((doc_id, *counts, brute.sha256(listed)))
    assert_same_rows([row[:5] for row in rows], expected)
    for *_, digest, spans in rows:
        base = (span for span in spans.split(",") if not span.startswith("learned"))
        assert brute.sha256(",".join(base)) == digest


def exact_copies(rows, corpus):
    assert_same_rows(rows, corpus.rows(queries_sql.EXACT_DUPLICATES_SQL))


def token_round_trip(rows, corpus):
    tokenizer = brute.load_reference_tokenizer()
    expected = []
    for doc_id, text in corpus.texts():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        outputs = struct.pack(f"<{len(ids)}I", *ids), tokenizer.decode(ids, False)
        expected.append((doc_id, len(ids), *map(brute.sha256, outputs)))
    assert_same_rows(rows, expected)


def quality_scores(rows, corpus):
    folds = [(doc_id, is_in_fold(doc_id, 5, 0)) for doc_id, _ in corpus.texts()]
    assert_same_rows([row[:2] for row in rows], folds)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3) for *_, score, predicted in rows
    )
    if corpus.realistic:
        labels = dict(corpus.rows("SELECT doc_id, quality FROM labels"))
        for label, least in ((0, 0.8), (1, 0.97)):
            unseen = [row for row in rows if row[1] and labels.get(row[0]) == label]
            assert np.mean([row[3] == label for row in unseen]) >= least


def benchmark_overlap(rows, corpus):
    assert_same_rows(rows, corpus.rows(queries_sql.BENCHMARK_OVERLAP_SQL))
    assert any(row[-1] for row in rows) == bool(rows)


def near_copies(rows, corpus):
    prints = [(doc_id, brute.fingerprint(text)) for doc_id, text in corpus.texts()]
    classes = brute.hamming_clusters((value for _, value in prints), 3)
    first = {}
    for doc_id, value in sorted(row for row in prints if row[0] is not None):
        first.setdefault(classes[value], doc_id)
    expected = [
        (doc_id, f"{value:016x}", first.get(classes[value])) for doc_id, value in prints
    ]
    assert_same_rows(rows, expected)


def languages(rows, corpus):
    expected = [
        (doc_id, is_in_fold(doc_id, 4, 2), any(map(str.isalpha, text)))
        for doc_id, text in corpus.texts()
    ]
    assert_same_rows([(*row[:2], row[2] != "und") for row in rows], expected)
    assert all(0 <= row[3] <= 1 for row in rows)
    if corpus.realistic:
        labels = dict(corpus.rows("SELECT doc_id, lang FROM documents"))
        assert np.mean([row[2] == labels[row[0]] for row in rows if row[1]]) >= 0.98
        assert np.mean([row[4] for row in rows]) <= 0.01


def license_labels(rows, corpus):
    phrases = {
        "mit": "mit license",
        "apache": "apache license",
        "gpl": "general public license",
    }
    expected = []
    for doc_id, text in corpus.texts():
        words = brute.words(text)
        places = {
            at: label
            for label, phrase in phrases.items()
            for at in range(len(words))
            if words[at : at + len(phrase.split())] == phrase.split()
        }
        ends = min(places, default=None), max(places, default=None)
        labels = ",".join(sorted(set(places.values())))
        expected.append((doc_id, len(words), len(places), *ends, labels))
    assert_same_rows([row[:6] for row in rows], expected)
    for *_, base, labels, score in rows:
        assert set(base.split(",")) <= {"", *labels.split(",")} and 0 <= score <= 1


CHECKS = [
    url_verdicts,
    pseudo_likelihoods,
    secret_findings,
    exact_copies,
    token_round_trip,
    quality_scores,
    benchmark_overlap,
    near_copies,
    languages,
    license_labels,
]


@pytest.fixture(scope="module", params=["sample", "odd", "odd-as-if-large", "empty"])
def outcomes(request, spark):
    """The selected checks on one corpus. They mostly wait, so several run at a time."""
    name, _, large = request.param.partition("-")
    corpus = request.getfixturevalue(f"{name}_corpus")
    cases = (getattr(item, "callspec", None) for item in request.session.items)
    checks = [
        c.params["check"]
        for c in cases
        if c and c.params.get("outcomes") == request.param
    ]

    def run(check):
        check(
            collect_rows(getattr(queries, check.__name__)(spark, corpus.folder)), corpus
        )

    with large_data_paths(spark) if large else nullcontext(), ThreadPoolExecutor(
        5
    ) as pool:
        yield {check: pool.submit(run, check) for check in checks}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("check", CHECKS, ids=lambda check: check.__name__)
def test_query_gives_the_expected_result(outcomes, check):
    outcomes[check].result()


def test_the_command_line_offers_every_query_and_writes_its_result(
    spark, odd_corpus, tmp_path
):
    assert [query.__name__ for query in cli.QUERIES] == [
        check.__name__ for check in CHECKS
    ]
    output = str(tmp_path / "copies")
    cli.run(
        spark,
        cli.parse(
            ["exact_copies", "--data-dir", odd_corpus.folder, "--output", output]
        ),
    )
    exact_copies(collect_rows(spark.read.parquet(output)), odd_corpus)
