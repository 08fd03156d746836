"""A generalised suffix automaton over words (Blumer et al., 1985), for finding quoted passages."""

from array import array
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np

# No arc leads to the root and no window ends in it, so it doubles as the "none" sentinel for both.
_ROOT = 0
_NO_WORD = -1


class Overlap(NamedTuple):
    """The overlap between a text and the indexed items.

    Attributes:
        n_words: the number of words in the text.
        longest: the length of the longest contiguous word sequence shared with any item.
        windows: the start and end word offsets of every window match.
        item_ids: the ids of the items that contain the matched windows.
    """

    n_words: int
    longest: int
    windows: list[tuple[int, int]]
    item_ids: set


class SuffixAutomaton:
    """Recognises every contiguous word sequence in the indexed items, using linear space.

    A window is `window` consecutive words of an item, or the whole item if it is shorter. States
    and arcs are stored in flat int32 arrays, which are compact and fast to load in every task.
    """

    def __init__(self, items: Iterable[tuple[object, Iterable[bytes]]], window: int):
        self._window = window
        self._numbers = {}
        self._item_ids = []
        builder, texts = _AutomatonBuilder(), []
        for item_id, words in items:
            word_ids = (
                self._numbers.setdefault(word, len(self._numbers)) for word in words
            )
            texts.append(array("i", word_ids))
            self._item_ids.append(item_id)
            builder.add(texts[-1])
        self._links = builder.links
        self._depths = builder.depths
        n_states = len(builder.links)

        windows = (builder.windows(text, window) for text in texts)
        state_items = (
            (state, item) for item, states in enumerate(windows) for state in states
        )
        self._first_owners, self._owners = _index_by_state(state_items, 2, n_states)
        self._first_arcs, self._words, self._targets = _index_by_state(
            builder.arcs(), 3, n_states
        )
        self._endings = _find_nearest_marked_states(
            self._links, np.diff(self._first_owners) > 0
        )

    def scan(self, words: Iterable[bytes]) -> Overlap:
        """Stream a text through the automaton, tracking the longest match at each word."""
        arc_offsets = self._first_arcs
        labels = self._words
        targets = self._targets
        links = self._links
        depths = self._depths
        match_states = self._endings
        state = _ROOT
        length = 0
        end = 0
        longest = 0
        windows = []
        seen = set()
        for end, word in enumerate(map(self._numbers.get, words), start=1):
            if word is None:
                state, length = _ROOT, 0
                continue
            while state:
                arcs_end = arc_offsets[state + 1]
                arc = bisect_left(labels, word, arc_offsets[state], arcs_end)
                if arc < arcs_end and labels[arc] == word:
                    break
                state = links[state]
                length = depths[state]
            else:
                # The root's arcs are stored first, one per word, so the word id is the arc index.
                arc = word
            state, length = targets[arc], length + 1
            if length > longest:
                longest = length
            match_state = match_states[state]
            while match_state:
                if (size := min(self._window, depths[match_state])) <= length:
                    windows.append((end - size, end))
                    seen.add(match_state)
                match_state = match_states[links[match_state]]
        return Overlap(end, longest, windows, self._owner_ids(seen))

    def _owner_ids(self, states: Iterable[int]) -> set:
        spans = (slice(*self._first_owners[state : state + 2]) for state in states)
        return {self._item_ids[item] for span in spans for item in self._owners[span]}


class _AutomatonBuilder:
    """Builds the automaton incrementally. Most states have one arc and need no dictionary."""

    def __init__(self):
        self.links = array("i", [-1])
        self.depths = array("i", [0])
        self._first_words = array("i", [_NO_WORD])
        self._first_targets = array("i", [_ROOT])
        self._further: dict[int, dict[int, int]] = {}

    def add(self, words: array) -> None:
        """Index all contiguous word sequences of an item."""
        state = _ROOT
        for word in words:
            state = self._extend(state, word)

    def arcs(self) -> Iterator[tuple[int, int, int]]:
        """Yield (source state, word, target state) for each arc."""
        for state, (word, target) in enumerate(
            zip(self._first_words, self._first_targets)
        ):
            if word != _NO_WORD:
                yield state, word, target
        for state, extra_arcs in self._further.items():
            for word, target in extra_arcs.items():
                yield state, word, target

    def windows(self, words: array, window: int) -> Iterator[int]:
        """Yield the state for each window of an item."""
        state, size = _ROOT, min(window, len(words))
        for end, word in enumerate(words, start=1):
            state = self._target(state, word)
            while self.depths[self.links[state]] >= size:
                state = self.links[state]
            if end >= size:
                yield state

    def _extend(self, last: int, word: int) -> int:
        """Append `word` to the prefix ending in state `last` and return the resulting state."""
        if self._target(last, word):
            return self._exact_target(last, word)
        new_state = self._add_state(_ROOT, self.depths[last] + 1)
        while last >= 0 and not self._target(last, word):
            self._point(last, word, new_state)
            last = self.links[last]
        if last >= 0:
            self.links[new_state] = self._exact_target(last, word)
        return new_state

    def _exact_target(self, state: int, word: int) -> int:
        """Return an arc's target, cloning it first if it also represents longer sequences."""
        target = self._target(state, word)
        depth = self.depths[state] + 1
        if self.depths[target] == depth:
            return target
        first_arc = self._first_words[target], self._first_targets[target]
        clone = self._add_state(self.links[target], depth, *first_arc)
        if target in self._further:
            self._further[clone] = dict(self._further[target])
        self.links[target] = clone
        while state >= 0 and self._target(state, word) == target:
            self._point(state, word, clone)
            state = self.links[state]
        return clone

    def _add_state(
        self, link: int, depth: int, word: int = _NO_WORD, target: int = _ROOT
    ) -> int:
        self.links.append(link)
        self.depths.append(depth)
        self._first_words.append(word)
        self._first_targets.append(target)
        return len(self.links) - 1

    def _target(self, state: int, word: int) -> int:
        if self._first_words[state] == word:
            return self._first_targets[state]
        return (
            self._further[state].get(word, _ROOT) if state in self._further else _ROOT
        )

    def _point(self, state: int, word: int, target: int) -> None:
        if self._first_words[state] in (word, _NO_WORD):
            self._first_words[state], self._first_targets[state] = word, target
        else:
            self._further.setdefault(state, {})[word] = target


def _index_by_state(
    rows: Iterable[tuple], n_columns: int, n_states: int
) -> list[array]:
    """Sort rows by their leading state column; return per-state offsets and the other columns."""
    columns = np.fromiter(chain.from_iterable(rows), np.int32).reshape(-1, n_columns).T
    states, *values = columns[:, np.lexsort(columns[::-1])]
    return [
        *map(_to_int_array, [np.searchsorted(states, np.arange(n_states + 1)), *values])
    ]


def _find_nearest_marked_states(links: array, is_marked: np.ndarray) -> array:
    """Return the first marked state on each state's suffix-link path, including itself."""
    nearest = np.where(is_marked, np.arange(len(links)), np.maximum(links, _ROOT))
    while ((next_nearest := nearest[nearest]) != nearest).any():
        nearest = next_nearest
    return _to_int_array(nearest)


def _to_int_array(numbers: np.ndarray) -> array:
    """Convert to an int32 `array`, which has faster scalar access than a NumPy array."""
    return array("i", numbers.astype(np.int32).tobytes())
