"""Detect and remove benchmark contamination in a training corpus.

Benchmark items are compiled into a suffix automaton that is sent to the executors, so the corpus
is never shuffled. A benchmark too large for one automaton is sharded, with one pass per shard.
"""

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, pmod, size, xxhash64

from carewalk.llm.batches import annotate, split_text_chunks, temp_column_name, to_utf8
from carewalk.llm.suffix_automaton import SuffixAutomaton
from carewalk.llm.words import split_words, word_array, word_bounds
from carewalk.scratch import materialize

# An automaton uses about 200 bytes per word during construction, and 60 once built.
AUTOMATON_WORDS = 1_500_000

_SPANS_TYPE = "array<struct<start: long, end: long>>"
_FINDINGS_SCHEMA = f"n_words long, n_hit long, longest_match long, spans {_SPANS_TYPE}, item_ids array<string>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    max_coverage: float = 0.05,
    automaton_words: int = AUTOMATON_WORDS,
    text_col: str = "text",
) -> DataFrame:
    """Annotate each document with its overlap with the (`item_id`, `text`) rows of `benchmark`.

    A word counts as a hit if it is part of a match of at least `window` words, or of a full match
    of a shorter item. Items without words never match. Item ids are deduplicated; an item with a
    null id produces hits but is not listed.

    The added columns are:
        n_words, n_hit: the total word count and the number of hits.
        longest_match: the most consecutive words shared with an item, even if below `window`.
        spans: the runs of hits, as zero-based, end-exclusive word ranges.
        item_ids: the ids of the matched items, as sorted strings.
        clean_text: the text with its spans removed; unchanged, even if null, if there are none.
        contaminated: whether there are hits and they cover at least `max_coverage` of the words.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    initial_cols = {
        "longest_match": lit(0).cast("long"),
        "spans": array().cast(_SPANS_TYPE),
        "item_ids": array().cast("array<string>"),
    }
    annotated = docs.withColumns(initial_cols)
    checkpoint = None
    clean_col = temp_column_name()
    for shard, automaton in enumerate(
        _build_automata(benchmark, window, automaton_words)
    ):
        if shard:
            checkpoint = (
                checkpoint.replace(annotated) if checkpoint else materialize(annotated)
            )
            annotated = checkpoint.rows
        annotated = _scan(annotated, automaton, text_col, clean_col)

    threshold = Fraction(str(max_coverage)).limit_denominator()
    meets_threshold = (
        col("n_hit") * threshold.denominator >= col("n_words") * threshold.numerator
    )
    return annotated.withColumns(
        {
            "clean_text": coalesce(clean_col, text_col),
            "contaminated": (col("n_hit") > 0) & meets_threshold,
        }
    ).drop(clean_col)


def _build_automata(
    benchmark: DataFrame, window: int, max_words: int
) -> Iterator[SuffixAutomaton]:
    """Yield one automaton per benchmark shard, each with up to roughly `max_words` words."""
    word_count = size(word_array("text"))
    items = (
        benchmark.select(col("item_id").cast("string"), "text")
        .filter(word_count > 0)
        .distinct()
    )
    n_words = items.select(F.sum(word_count)).first()[0] or 0
    n_shards = max(1, math.ceil(n_words / max_words))
    for shard in range(n_shards):
        shard_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_shards)) == shard
        )
        rows = shard_items.select("item_id", to_utf8("text")).collect()
        yield SuffixAutomaton(
            ((item_id, split_words(bytes(text))) for item_id, text in rows), window
        )


def _scan(
    docs: DataFrame, automaton: SuffixAutomaton, text_col: str, clean_col: str
) -> DataFrame:
    """Merge one automaton's matches with earlier passes and put the cleaned text in `clean_col`."""

    def scan_batch(*columns: list) -> Iterator[tuple]:
        for text, prev_longest, prev_spans, prev_item_ids in zip(*columns):
            overlap = automaton.scan(
                chain.from_iterable(map(split_words, split_text_chunks(text)))
            )
            spans = _merge_windows(
                [
                    *overlap.windows,
                    *((span["start"], span["end"]) for span in prev_spans),
                ]
            )
            yield (
                overlap.n_words,
                sum(end - start for start, end in spans),
                max(prev_longest, overlap.longest),
                spans,
                sorted(overlap.item_ids.union(prev_item_ids) - {None}),
                _remove_spans(text, spans) if spans else None,
            )

    prev_cols = map(col, ("longest_match", "spans", "item_ids"))
    return annotate(
        docs,
        text_col,
        scan_batch,
        f"{_FINDINGS_SCHEMA}, {clean_col} string",
        *prev_cols,
    )


def _merge_windows(windows: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    spans: list[tuple[int, int]] = []
    for start, end in sorted(windows):
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(spans[-1][1], end))
        else:
            spans.append((start, end))
    return spans


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    bounds = word_bounds(text)
    clean_parts = []
    offset = 0
    for start, end in spans:
        clean_parts.append(text[offset : bounds[start][0]])
        offset = bounds[end - 1][1]
    return b"".join([*clean_parts, text[offset:]])
