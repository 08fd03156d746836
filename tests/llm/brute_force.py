"""Brute-force reference implementations of the text operators."""

import hashlib
import itertools
import os
import re
from collections.abc import Iterable

import xxhash
from tokenizers import Tokenizer

from carewalk.llm.queries import TOKENIZER_FILE
from tests.support.brute_force import components


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def words(text: str | None) -> list[str]:
    return re.findall(r"[0-9a-z\x80-\U0010ffff]+", lower(text))


def load_reference_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    tokens = re.findall(r"[^ \t-\r]+", lower(text))
    starts = range(max(len(tokens) - shingle_words + 1, 1) if tokens else 0)
    hashes = [
        xxhash.xxh64(" ".join(tokens[i : i + shingle_words]).encode(), 42).intdigest()
        for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_clusters(fingerprints: Iterable[int], max_distance: int) -> dict[int, int]:
    """Map each fingerprint to the minimum of its connected component, comparing all pairs."""
    pairs = itertools.combinations_with_replacement(set(fingerprints), 2)
    edges = [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]
    return {member: component_id for member, component_id, _ in components(edges)}


def overlap(tokens: list, items: list[tuple], ngram_size: int) -> tuple[set[int], set]:
    """Return the word positions covered by matching n-grams and the ids of the matched items."""
    matched_positions, matched_item_ids = set(), set()
    for item_id, item in items:
        size = min(ngram_size, len(item))
        ngrams = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} - {()}
        for start in range(len(tokens) - size + 1):
            if tuple(tokens[start : start + size]) in ngrams:
                matched_positions.update(range(start, start + size))
                matched_item_ids.add(item_id)
    return matched_positions, matched_item_ids


def find_baseline_secrets(text: str) -> list[tuple[str, int, int]]:
    assignment_re = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assignment_re, lower(text))
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def split_host_and_path(url: str | None) -> tuple[str, str]:
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    return lower(host), slash + path
