"""A deterministic automaton that accepts exactly the token sequences which BPE can produce.

Based on Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA" (2024). The
construction starts from a single state with an arc for every byte. Merging u and v adds an arc uv
to every state that has an arc u, and redirects the u arcs to a copy of their target with no v arc.

All arcs with the same label share a target, so the transition table only records which arcs each
state is missing. Each label is assigned a range of columns, and a merge reassigns part of u's range
to uv. This adds the new arcs to all states at once and keeps each row a short list of gaps.
"""

import itertools
from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

START_STATE = 0
# Indexes the extra sentinel entry at the end of the per-token tables.
_NO_TOKEN = -1


class LabelTrie:
    """A trie for longest-prefix token matching; `shorter` maps each match to the next longest."""

    def __init__(self, ids: Mapping[bytes, int], n_tokens: int):
        prefixes = sorted(
            {label[:end] for label in ids for end in range(len(label) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        edge_keys, longest = [-1], [_NO_TOKEN]
        self.shorter = np.full(n_tokens + 1, _NO_TOKEN)
        for prefix in prefixes[1:]:
            parent = nodes[prefix[:-1]]
            edge_keys.append(parent * 256 + prefix[-1])
            longest.append(ids.get(prefix, longest[parent]))
            if prefix in ids:
                self.shorter[ids[prefix]] = longest[parent]
        self._steps = pd.Index(edge_keys)
        self._longest = np.array(longest)

    def longest(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the longest token starting at each byte of each word, plus a final `_NO_TOKEN`."""
        matches = np.full(len(data) + 1, _NO_TOKEN)
        pos = np.arange(len(data))
        node = np.zeros(len(data), np.intp)
        bytes_left = np.repeat(offsets[1:], np.diff(offsets)) - pos
        for depth in itertools.count():
            node = self._steps.get_indexer(node * 256 + data[pos + depth])
            pos, node = pos[node >= 0], node[node >= 0]
            matches[pos] = self._longest[node]
            has_next = bytes_left[pos] > depth + 1
            pos, node = pos[has_next], node[has_next]
            if not len(pos):
                return matches


@dataclass(frozen=True)
class TokenAutomaton:
    """Lookup tables for the tokenization DFA. All states are accepting.

    Attributes:
        labels: the byte string that labels each token's arcs.
        lengths: the length of each token in bytes.
        targets: the target state of each token's arcs.
        columns: each token's column in the transition table.
        gaps: start and end offsets of the ranges with no arc, in the row-major transition table.
        trie: a trie of all arc labels.
    """

    labels: list[bytes]
    lengths: np.ndarray
    targets: np.ndarray
    columns: np.ndarray
    gaps: np.ndarray
    trie: LabelTrie

    def has_arc(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return whether each state has an arc for the corresponding token."""
        cells = states * len(self.columns) + self.columns[tokens]
        return np.searchsorted(self.gaps, cells, "right") & 1 == 0

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the non-empty words delimited by `offsets` as tokens and per-word token offsets.

        All words are processed in lockstep, each following the unique path that spells it. The
        search tries the longest label first and backtracks one arc at a dead end. Only one path
        reaches each position in a word, so none is entered twice and the running time is linear.
        """
        longest = self.trie.longest(data, offsets)
        ending_at = np.full(len(data), _NO_TOKEN)
        # No merge can cross a position that no label spans, so split long words at those positions.
        positions = np.arange(len(longest))
        max_end = np.maximum.accumulate(positions + self.lengths[longest])
        boundaries = positions[np.append(0, max_end[:-1]) == positions]
        start, end = boundaries[:-1], boundaries[1:]
        pos, token = start, longest[start]
        while len(pos):
            prev = np.where(pos > start, ending_at[pos - 1], _NO_TOKEN)
            advance = self.has_arc(self.targets[prev], token)
            backtrack = token == _NO_TOKEN
            ending_at[pos[backtrack] - 1] = _NO_TOKEN
            pos = pos + self.lengths[token] * advance - self.lengths[prev] * backtrack
            ending_at[pos[advance] - 1] = token[advance]
            token = np.where(
                advance,
                longest[pos],
                self.trie.shorter[np.where(backtrack, prev, token)],
            )
            active = pos < end
            start = start[active]
            end = end[active]
            pos = pos[active]
            token = token[active]
        last_bytes = np.flatnonzero(ending_at != _NO_TOKEN)
        return ending_at[last_bytes], np.searchsorted(last_bytes, offsets)


def compile_merges(
    ids: Mapping[bytes, int], merges: Sequence[tuple[bytes, bytes]]
) -> TokenAutomaton:
    """Build the automaton by applying the merges in priority order.

    Every byte must be a token, and each merge must combine two earlier tokens into a new one.
    Merge lists produced by BPE training meet these requirements.
    """
    _validate_merges(ids, merges)
    n_tokens = max(ids.values()) + 1
    alphabet = [ids[bytes([byte])] for byte in range(256)]
    rules = [(ids[left], ids[right], ids[left + right]) for left, right in merges]

    widths = [1] * n_tokens
    for left, _, merged in reversed(rules):
        widths[left] += widths[merged]
    columns = [0] * (n_tokens + 1)
    ends = [0] * n_tokens
    for token, end in zip(
        alphabet, itertools.accumulate(widths[token] for token in alphabet)
    ):
        columns[token], ends[token] = end - widths[token], end

    # The last column is reserved for merges that can never apply; no state has an arc in it.
    states = [array("I", [n_tokens, n_tokens + 1])]
    targets = [START_STATE] * (n_tokens + 1)
    reachable = set(alphabet)
    for left, right, merged in rules:
        target_gaps = states[targets[left]]
        gap = (columns[right], ends[right])
        columns[merged], ends[merged] = ends[left] - widths[merged], ends[left]
        ends[left] = columns[merged]
        if {left, right} <= reachable and not bisect_right(
            target_gaps, columns[right]
        ) & 1:
            reachable.add(merged)
            targets[merged], targets[left] = targets[right], len(states)
            states.append(_with_gap(target_gaps, *gap))

    gaps = [
        np.array(states[state], int) + state * len(columns)
        for state in sorted(set(targets))
    ]
    labels = [b""] * n_tokens
    for label, token in ids.items():
        labels[token] = label
    return TokenAutomaton(
        labels,
        np.array([*map(len, labels), 0]),
        np.array(targets),
        np.array(
            [
                column if token in reachable else n_tokens
                for token, column in enumerate(columns)
            ]
        ),
        np.concatenate(gaps),
        LabelTrie({labels[token]: token for token in reachable}, n_tokens),
    )


def _validate_merges(
    ids: Mapping[bytes, int], merges: Sequence[tuple[bytes, bytes]]
) -> None:
    known_tokens = {bytes([byte]) for byte in range(256)}
    for left, right in merges:
        if (
            left not in known_tokens
            or right not in known_tokens
            or left + right in known_tokens
        ):
            raise ValueError(
                f"{left!r} + {right!r} does not make a new token of earlier ones."
            )
        known_tokens.add(left + right)
    if missing := known_tokens - ids.keys():
        raise ValueError(f"The vocabulary lacks {min(missing)!r}.")


def _with_gap(gaps: array, start: int, end: int) -> array:
    """Return a copy of a row's gaps with the column range [`start`, `end`) merged in."""
    low = bisect_left(gaps, start)
    high = bisect_right(gaps, end)
    bounds = [bound for bound, index in ((start, low), (end, high)) if not index & 1]
    return gaps[:low] + array(gaps.typecode, bounds) + gaps[high:]
