"""Credential detection using three fixed regex patterns and formats learned from examples.

The patterns require a keyword, a prefix or a long run of hex digits. The learned formats also
detect standalone credentials: every long token is a candidate, and is reported if it is much more
likely under a credential format than as an ordinary token.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, length

from carewalk.llm.batches import Slices, annotate, map_texts, temp_column_name
from carewalk.llm.format_grammar import (
    FormatAutomaton,
    infer_format,
    build_generic_format,
)
from carewalk.llm.samples import balanced_sample
from carewalk.scratch import materialize

# Maps each kind to a regex whose last group captures the credential, and that group's min length.
BASE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
LEARNED = "learned"
# Label for negative (non-credential) examples.
ORDINARY = "ordinary"
# Shorter tokens rarely provide enough evidence for any format.
CANDIDATE_LENGTH = 16

_BASE = {
    kind: (re.compile(pattern), min_length)
    for kind, (pattern, min_length) in BASE_PATTERNS.items()
}


class Secret(NamedTuple):
    """A detected credential spanning code points [`start`, `end`).

    `resembles` and `log_odds` are set only for findings from learned formats.
    """

    kind: str
    start: int
    end: int
    resembles: str | None = None
    log_odds: float | None = None


@dataclass(frozen=True)
class SecretModel:
    """One automaton per credential kind, plus background automata for ordinary long tokens."""

    formats: dict[str, FormatAutomaton]
    ordinary: list[FormatAutomaton]

    def judge(self, candidate: str) -> tuple[float, str | None]:
        """Return the best credential format's log-odds against an ordinary token, and its label."""
        log_likelihood, label = max(
            (
                (fmt.log_likelihood(candidate), label)
                for label, fmt in self.formats.items()
            ),
            default=(float("-inf"), None),
        )
        return (
            log_likelihood
            - max(fmt.log_likelihood(candidate) for fmt in self.ordinary),
            label,
        )


def label_by_patterns(
    docs: DataFrame, text_col: str = "text", min_length: int = CANDIDATE_LENGTH
) -> DataFrame:
    """Build (`label`, `value`) examples: pattern matches by kind, other candidates as ordinary."""
    candidate_regex = _candidate_pattern(min_length)

    def extract_examples(slices: Slices) -> Iterator[tuple]:
        for texts in slices:
            examples = set()
            for text in map(bytes.decode, texts):
                base_matches = _find_base_matches(text)
                examples.update(
                    (kind, match[match.lastindex]) for kind, match in base_matches
                )
                examples.update(
                    (ORDINARY, match[0])
                    for match in _find_uncovered_candidates(
                        base_matches, candidate_regex, text
                    )
                )
            if examples:
                yield tuple(map(list, zip(*examples)))

    return map_texts(docs, text_col, extract_examples, "label string, value string")


def fit_secret_model(
    examples_df: DataFrame, max_rows: int = 4000, max_length: int = 256
) -> SecretModel:
    """Infer one format per `label` from at most `max_rows` distinct examples in total.

    Rows containing nulls are skipped, as are values longer than `max_length` characters, which are
    blobs rather than credentials. With no examples, only the fixed patterns produce findings.
    """
    non_null_df = examples_df.select("label", "value").dropna()
    deduplicated = materialize(
        non_null_df.filter(length("value") <= max_length).distinct()
    )
    values_by_label: dict[str, list[str]] = {ORDINARY: []}
    for label, value in balanced_sample(
        deduplicated.rows, "value", "label", max_rows
    ).collect():
        values_by_label.setdefault(label, []).append(value)
    deduplicated.drop()
    formats = {label: infer_format(values) for label, values in values_by_label.items()}
    background_formats = [formats.pop(ORDINARY), build_generic_format()]
    return SecretModel(formats, background_formats)


def find_secrets(
    docs: DataFrame,
    model: SecretModel,
    min_log_odds: float = 10.0,
    text_col: str = "text",
    min_length: int = CANDIDATE_LENGTH,
) -> DataFrame:
    """Add a `secrets` column of findings and a `redacted` column with them masked in the text.

    Every token of at least `min_length` characters is a candidate, and is reported if its log-odds
    are at least `min_log_odds`.

    Findings are sorted by start offset, then by kind in `BASE_PATTERNS` order, with learned ones
    last. A pattern finding spans the whole match; candidates inside it are not reported again. A
    text with no findings gets an empty array and is left unchanged, even if null.
    """
    candidate_regex = _candidate_pattern(min_length)

    def scan_batch(texts: list[bytes]) -> Iterator[tuple]:
        for text in map(bytes.decode, texts):
            base_matches = _find_base_matches(text)
            secrets = [Secret(kind, *match.span()) for kind, match in base_matches]
            for match in _find_uncovered_candidates(
                base_matches, candidate_regex, text
            ):
                log_odds, label = model.judge(match[0])
                if log_odds >= min_log_odds:
                    secrets.append(Secret(LEARNED, *match.span(), label, log_odds))
            secrets.sort(key=lambda secret: secret.start)
            yield secrets, _redact(text, secrets) if secrets else None

    secret_schema = "struct<kind: string, start: long, end: long, resembles: string, log_odds: double>"
    temp_col = temp_column_name()
    findings_df = annotate(
        docs, text_col, scan_batch, f"secrets array<{secret_schema}>, {temp_col} string"
    )
    return findings_df.withColumn("redacted", coalesce(temp_col, text_col)).drop(
        temp_col
    )


def _find_base_matches(text: str) -> list[tuple[str, re.Match]]:
    return [
        (kind, match)
        for kind, (pattern, min_length) in _BASE.items()
        for match in pattern.finditer(text)
        if len(match[match.lastindex]) >= min_length
    ]


def _candidate_pattern(min_length: int) -> re.Pattern:
    if min_length < 2:
        raise ValueError("A candidate needs at least two characters.")
    return re.compile(rf"(?a)[\w+/-][\w+/.-]{{{min_length - 2},}}[\w+/-]={{0,2}}")


def _find_uncovered_candidates(
    base_matches: list[tuple[str, re.Match]], candidate_regex: re.Pattern, text: str
) -> Iterator[re.Match]:
    """Yield the candidates that are not fully contained in any base pattern match."""
    pending_spans = sorted((match.span() for _, match in base_matches), reverse=True)
    covered_end = 0
    for candidate in candidate_regex.finditer(text):
        while pending_spans and pending_spans[-1][0] <= candidate.start():
            covered_end = max(covered_end, pending_spans.pop()[1])
        if candidate.end() > covered_end:
            yield candidate


def _redact(text: str, secrets: list[Secret]) -> str:
    parts, offset = [], 0
    for secret in secrets:
        if secret.start >= offset:
            parts += [text[offset : secret.start], "[REDACTED]"]
        offset = max(offset, secret.end)
    return "".join([*parts, text[offset:]])
