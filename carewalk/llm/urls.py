"""Column expressions for URL parsing, rule matching and lexical feature extraction."""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    greatest,
    length,
    lit,
    log2,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    struct,
    substring_index,
    transform,
    when,
)

from carewalk.llm.words import ascii_lower

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """An allow or block rule for a lowercase host and its subdomains, under the prefix `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def extract_host(url: Column) -> Column:
    """Extract the host: the text after the first `://` up to `/`, `?` or `#`.

    Only A-Z are lowercased. Returns an empty string if the URL has no `://`.
    """
    return ascii_lower(_extract_group(url, _HOST_AND_PATH_PATTERN))


def extract_path(url: Column) -> Column:
    """Extract the path up to `?` or `#`, or an empty string if the URL has no `://`."""
    return _extract_group(url, _HOST_AND_PATH_PATTERN, 2)


def match_longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return (`rule`, `verdict`) for the longest matching rule; ties go to the earlier rule."""
    matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(lit(rule.host + rule.path), lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(*matches, lit(None)).cast("struct<rule: string, verdict: string>")


def lexical_features(url: Column) -> dict[str, Column]:
    """Return numeric lexical features of a URL. All are zero for a null or empty URL."""
    url = coalesce(url, lit(""))
    host, path, query = (
        extract_host(url),
        extract_path(url),
        _extract_group(url, r"\A[^?#]*\?([^#]*)"),
    )
    return {
        "length": length(url),
        "host_length": length(host),
        "path_length": length(path),
        "host_depth": _count_matches(host, "[^.]+"),
        "path_depth": _count_matches(path, "[^/]+"),
        "host_hyphens": _count_matches(host, "-"),
        "digit_ratio": _digit_ratio(url),
        "host_digit_ratio": _digit_ratio(host),
        "entropy": _entropy(url),
        "parameters": _count_matches(query, "[^&;]+"),
        "tracking_parameters": _count_matches(query, "(?i)(?<![^&;])utm_"),
    }


def suffix_keys(url: Column) -> dict[str, Column]:
    """Return a URL's grouping keys: TLD, domain, file extension and top-level directory."""
    host, path = extract_host(url), extract_path(url)
    return {
        "top_level": substring_index(host, ".", -1),
        "domain": substring_index(host, ".", -2),
        "extension": ascii_lower(_extract_group(path, r"\.([^./]*)\z")),
        "folder": _extract_group(path, r"\A/([^/]*)/"),
    }


def _extract_group(text: Column, pattern: str, group: int = 1) -> Column:
    return regexp_extract(coalesce(text, lit("")), pattern, group)


def _count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern))


def _digit_ratio(text: Column) -> Column:
    return _count_matches(text, "[0-9]") / greatest(length(text), lit(1))


def _entropy(text: Column) -> Column:
    """Compute the character-level Shannon entropy, in bits."""
    probabilities = transform(
        array_distinct(regexp_extract_all(text, lit("(?s)."), 0)),
        lambda character: 1 - length(replace(text, character)) / length(text),
    )
    return aggregate(probabilities, lit(0.0), lambda acc, p: acc - p * log2(p))
