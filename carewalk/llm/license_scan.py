"""License notice detection using an exact set-similarity join between text blocks and templates.

The set elements (tokens) are word bigrams, so a short notice does not match text that merely
contains its words in scattered positions. A block matches a template if it contains at least a
given fraction of the template's distinct tokens.

The join is PPJoin (Xiao et al., WWW 2008) adapted to containment. With tokens ordered by corpus
frequency, a matching block must share one of the template's rarest tokens (prefix filter), have
enough tokens (length filter), and have enough remaining after the shared one (positional filter).
Candidates are then verified, so there are no false negatives or false positives. Only built-in
Spark functions are used.
"""

import itertools
import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    explode,
    flatten,
    get,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from carewalk.llm.license_notices import PHRASES, TEMPLATES
from carewalk.llm.words import split_words, word_array
from carewalk.operators.skew import broadcast_if_small
from carewalk.scratch import materialize

# (label, text) pairs, and their tokenized form: (label, words or tokens).
Notices = Sequence[tuple[str, str]]
_TokenizedNotices = list[tuple[str, list[str]]]


def scan_licenses(
    docs: DataFrame,
    templates: Notices = TEMPLATES,
    phrases: Notices = PHRASES,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, `n_words`, phrase positions (`places`) and template `matches`.

    `places` holds (`word`, `label`) structs. `matches` holds (`word`, `label`, `containment`)
    structs, where `word` is the block's start offset. Both arrays are sorted and word offsets are
    zero-based. Blocks are twice the length of the longest template and overlap by half, so a
    notice always fits within one block regardless of line breaks.

    Null or empty text yields zero words and two empty arrays. Rows are scanned independently, so
    null and duplicate ids are safe. Other columns are ignored.
    """
    if not (templates and 0 < threshold <= 1):
        raise ValueError(
            "The scan needs a template, and a threshold above 0 and at most 1."
        )
    template_tokens = [
        (label, [*map(" ".join, itertools.pairwise(words))])
        for label, words in _tokenize_notices(templates, min_words=2)
    ]

    words_df = docs.select(col(id_col).alias("id"), word_array(text_col).alias("words"))
    scanned_df = materialize(
        words_df.withColumn(
            "tokens", _known_tokens(col("words"), template_tokens)
        ).select(
            monotonically_increasing_id().alias("row"),
            "id",
            size("words").cast("long").alias("n_words"),
            _find_phrase_positions(
                col("words"), _tokenize_notices(phrases, min_words=1)
            ).alias("places"),
            _blocks(col("tokens"), max(len(t) for _, t in template_tokens)).alias(
                "blocks"
            ),
        )
    ).rows

    blocks_df = scanned_df.select("row", inline("blocks"))
    matches = materialize(
        _containment_join(blocks_df, template_tokens, Fraction(str(threshold)))
        .groupBy("row")
        .agg(collect_set(struct("word", "label", "containment")).alias("matches"))
    )
    return scanned_df.join(
        broadcast_if_small(matches.rows, matches.count), "row", "left"
    ).select(
        col("id").alias(id_col),
        "n_words",
        "places",
        sort_array(coalesce("matches", array())).alias("matches"),
    )


def _tokenize_notices(notices: Notices, min_words: int) -> _TokenizedNotices:
    tokenized = [
        (label, [*map(bytes.decode, split_words(text.encode()))])
        for label, text in notices
    ]
    if any(len(words) < min_words for _, words in tokenized):
        raise ValueError("A phrase needs at least one word, and a template two.")
    return tokenized


def _find_phrase_positions(words: Column, phrases: _TokenizedNotices) -> Column:
    """Return a (`word`, `label`) struct for every exact occurrence of a phrase."""

    def matches_at(start: Column) -> Column:
        matches = (
            when(
                F.slice(words, start + 1, len(phrase)) == lit(phrase),
                struct(start.alias("word"), lit(label).alias("label")),
            )
            for label, phrase in sorted(phrases)
        )
        return array_compact(
            array(*matches).cast("array<struct<word: long, label: string>>")
        )

    first_words = [phrase[0] for _, phrase in phrases]
    starts = array_compact(
        transform(words, lambda word, i: when(word.isin(first_words), i))
    )
    return flatten(transform(starts, matches_at))


def _known_tokens(words: Column, templates: _TokenizedNotices) -> Column:
    """Return the bigram starting at each word, or null if it is in no template and cannot match."""
    tokens = sorted({token for _, template in templates for token in template})
    first_words = sorted({token.partition(" ")[0] for token in tokens})

    def token_at(word: Column, i: Column) -> Column:
        token = concat(word, lit(" "), get(words, i + 1))
        return when(word.isin(first_words) & token.isin(tokens), token)

    return transform(words, token_at)


def _blocks(tokens: Column, stride: int) -> Column:
    """Return the start offset (`word`) and distinct `tokens` of each non-empty block."""

    def build_block(start: Column) -> Column:
        distinct = array_distinct(array_compact(F.slice(tokens, start + 1, 2 * stride)))
        return struct(start.cast("long").alias("word"), distinct.alias("tokens"))

    starts = sequence(lit(0), greatest(size(tokens) - stride - 1, lit(0)), lit(stride))
    return F.filter(
        transform(starts, build_block), lambda block: size(block["tokens"]) > 0
    )


def _containment_join(
    blocks_df: DataFrame, templates: _TokenizedNotices, threshold: Fraction
) -> DataFrame:
    """Return (`row`, `word`, `label`, `containment`) for each matching block-template pair."""
    # Blocks contain only template tokens, which bounds the size of this collect.
    frequency = dict(
        blocks_df.select(explode("tokens")).groupBy("col").count().collect()
    )
    vocabulary = {token for _, template in templates for token in template}
    token_order = sorted(vocabulary, key=lambda token: (frequency.get(token, 0), token))
    rank_by_token = {token: rank for rank, token in enumerate(token_order, start=1)}

    prefixes = []
    for label, template in templates:
        ranks = sorted({rank_by_token[token] for token in template})
        required_overlap = math.ceil(threshold * len(ranks))
        prefixes += [
            (token, label, ranks, required_overlap)
            for token in ranks[: len(ranks) - required_overlap + 1]
        ]
    prefix_tokens = sorted({token_order[token - 1] for token, *_ in prefixes})
    min_overlap = min(required_overlap for *_, required_overlap in prefixes)

    token_ranks = transform(
        "tokens", lambda token: array_position(lit(token_order), token).cast("int")
    )
    block_prefix = F.slice(
        "ranks", 1, greatest(size("ranks") - min_overlap + 1, lit(0))
    )
    probe_df = (
        blocks_df.filter(exists("tokens", lambda token: token.isin(prefix_tokens)))
        .select("row", "word", sort_array(token_ranks).alias("ranks"))
        .select("*", posexplode(block_prefix).alias("position", "token"))
    )
    index_df = broadcast_if_small(
        _build_prefix_index(blocks_df.sparkSession, prefixes), len(prefixes)
    )
    length_filter = size("ranks") >= col("needed")
    positional_filter = size("ranks") - col("position") >= col("needed")
    return (
        probe_df.join(index_df, "token")
        .filter(length_filter & positional_filter)
        .withColumn("shared", array_intersect("ranks", "template"))
        .filter("size(shared) >= needed AND array_min(shared) = token")
        .selectExpr(
            "row", "word", "label", "size(shared) / size(template) AS containment"
        )
    )


def _build_prefix_index(spark: SparkSession, prefixes: list[tuple]) -> DataFrame:
    entries = array(*(struct(*map(lit, entry)) for entry in prefixes))
    return spark.tvf.inline(entries).toDF("token", "label", "template", "needed")
