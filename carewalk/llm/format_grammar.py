"""Infer a string format from examples as a probabilistic automaton.

Uses ALERGIA (Carrasco and Oncina, 1994): build a prefix tree from the examples, and merge each
state into an earlier one unless a Hoeffding test shows that their suffix distributions differ.
Transitions are keyed by character class, while each state counts individual characters. A fixed
prefix is thus learned exactly, and a random body does not immediately make the tree sparse.
"""

import math
import string
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

_END = ""
_CLASSES = (string.digits, string.ascii_lowercase, string.ascii_uppercase, *"+/_.=-")
_CLASS_OF = {char: char_class for char_class in _CLASSES for char in char_class} | {
    _END: _END
}

# Additive smoothing for the end symbol and for every character of a class that a state has seen.
_PSEUDO_COUNT = 0.02
# Plain-text probabilities of staying in the same character class and of ending the string.
_PLAIN_STAY, _PLAIN_END = 0.8, 0.05


@dataclass(frozen=True)
class FormatAutomaton:
    """A per-state map from character to (log-probability, next state). State 0 is the start."""

    arcs: list[dict[str, tuple[float, int]]]

    def log_likelihood(self, value: str) -> float:
        """Return the log-probability of `value`, or -inf if the automaton cannot generate it."""
        state, total = 0, 0.0
        for char in (*value, _END):
            if (arc := self.arcs[state].get(char)) is None:
                return -math.inf
            total, state = total + arc[0], arc[1]
        return total


@dataclass(eq=False, slots=True)
class _State:
    visits: int = 0
    counts: Counter = field(default_factory=Counter)
    children: dict[str, "_State"] = field(default_factory=dict)

    def shares(self) -> Counter:
        """Return the relative frequency of each next character and character class."""
        frequencies = Counter()
        for char, count in self.counts.items():
            for event in {char, _CLASS_OF[char]}:
                frequencies[event] += count / self.visits
        return frequencies


def infer_format(
    examples: Iterable[str], significance: float = 0.01
) -> FormatAutomaton:
    """Learn an automaton from examples, skipping any with a character outside the known classes."""
    states = [
        _build_prefix_tree(
            value for value in examples if _CLASS_OF.keys() >= set(value)
        )
    ]
    while frontier := [
        (parent, char_class, child)
        for parent in states
        for char_class, child in parent.children.items()
        if child not in states
    ]:
        parent, char_class, child = max(frontier, key=lambda arc: arc[2].visits)
        if candidates := [
            state for state in states if _are_compatible(state, child, significance)
        ]:
            parent.children[char_class] = max(
                candidates, key=lambda state: _score_state_fit(state, child)
            )
            _merge_subtree(parent.children[char_class], child)
        else:
            states.append(child)
    return FormatAutomaton([_smoothed_transitions(state, states) for state in states])


def build_generic_format() -> FormatAutomaton:
    """Build a background model of words and numbers: long runs drawn uniformly from one class."""

    def build_arcs(current_class: str | None) -> dict[str, tuple[float, int]]:
        other_classes = [
            char_class for char_class in _CLASSES if char_class != current_class
        ]
        probs = {current_class: _PLAIN_STAY} if current_class else {}
        probs |= dict.fromkeys(
            other_classes, (1 - _PLAIN_END - sum(probs.values())) / len(other_classes)
        )
        return {_END: (math.log(_PLAIN_END), 0)} | {
            char: (math.log(prob / len(char_class)), 1 + _CLASSES.index(char_class))
            for char_class, prob in probs.items()
            for char in char_class
        }

    return FormatAutomaton(
        [build_arcs(current_class) for current_class in (None, *_CLASSES)]
    )


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for value in examples:
        state = root
        for char in (*value, _END):
            state.visits += 1
            state.counts[char] += 1
            if char != _END:
                if _CLASS_OF[char] not in state.children:
                    state.children[_CLASS_OF[char]] = _State()
                state = state.children[_CLASS_OF[char]]
    return root


def _are_compatible(state: _State, subtree: _State, significance: float) -> bool:
    scale = math.sqrt(math.log(2 / significance) / 2)
    pairs = [(state, subtree)]
    while pairs:
        left, right = pairs.pop()
        tolerance = scale * (left.visits**-0.5 + right.visits**-0.5)
        if tolerance >= 1:
            continue
        frequency_diffs = left.shares()
        frequency_diffs.subtract(right.shares())
        if any(abs(diff) > tolerance for diff in frequency_diffs.values()):
            return False
        shared = (
            char_class for char_class in right.children if char_class in left.children
        )
        pairs += [
            (left.children[char_class], right.children[char_class])
            for char_class in shared
        ]
    return True


def _score_state_fit(state: _State, other: _State) -> float:
    """Return the smoothed log-likelihood of the character counts of `other` under `state`."""
    total = state.visits + _PSEUDO_COUNT * len(_CLASS_OF)
    return sum(
        count * math.log((state.counts[char] + _PSEUDO_COUNT) / total)
        for char, count in other.counts.items()
    )


def _merge_subtree(state: _State, subtree: _State) -> None:
    pairs = [(state, subtree)]
    while pairs:
        target, source = pairs.pop()
        target.visits += source.visits
        target.counts.update(source.counts)
        for char_class, child in source.children.items():
            if char_class in target.children:
                pairs.append((target.children[char_class], child))
            else:
                target.children[char_class] = child


def _smoothed_transitions(
    state: _State, states: list[_State]
) -> dict[str, tuple[float, int]]:
    targets = {_END: 0}
    for char_class, child in state.children.items():
        targets |= dict.fromkeys(char_class, states.index(child))
    total = state.visits + _PSEUDO_COUNT * len(targets)
    return {
        char: (math.log((state.counts[char] + _PSEUDO_COUNT) / total), target)
        for char, target in targets.items()
    }
