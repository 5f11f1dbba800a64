"""Compile BPE merges into a deterministic automaton (DFA) that accepts only correct tokenizations.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization
DFA" (2024). It starts with one state and an arc for each byte. Each merge `(u, v)` then adds an
arc `uv` parallel to every path `u v`, and redirects the `u` arcs to a copy of their target state
without its `v` arc. In the resulting DFA, every word corresponds to exactly one path.

Two properties keep the transition tables small. First, all arcs with the same label lead to the
same state. Second, a state without a `v` arc never gains an arc for a later token that extends `v`
to the right. When labels are assigned depth-first by left token, latest merge first, those tokens
form one interval. A state is therefore stored as the sorted endpoints of its excluded label
intervals.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence

_NO_LABEL = -1


class TokenAutomaton:
    """DFA transition tables built from the token `ids` and `merges` of a byte-level vocabulary."""

    def __init__(self, ids: Mapping[bytes, int], merges: Sequence[tuple[bytes, bytes]]):
        byte_tokens = [bytes([byte]) for byte in range(256)]
        labels, excluded_intervals = _assign_labels(byte_tokens, merges)
        targets = dict.fromkeys(byte_tokens, array("i"))
        for (left, right), interval in zip(merges, excluded_intervals):
            if (
                left in targets
                and right in targets
                and _has_arc(targets[left], labels[right])
            ):
                targets[left + right] = targets[right]
                targets[left] = _remove_arcs(targets[left], *interval)

        # Lookup tables indexed by label: token id, length, target state and longest proper prefix.
        self._ids = array("i", [ids[token] for token in labels])
        self._lengths = array("i", map(len, labels))
        self._targets = [targets.get(token) for token in labels]
        self._longest = _build_longest_prefix_labels(
            {token: labels[token] for token in targets}
        )
        self._shorter = array(
            "i", [self._longest.get(token[:-1], _NO_LABEL) for token in labels]
        )

    def encode(self, word: bytes) -> list[int]:
        """Return the token ids along the unique path that matches `word`.

        Tries the longest match first and backtracks on failure. Only one path leads to each
        position, so dead ends are never revisited and the search runs in linear time.
        """
        lengths = self._lengths
        targets = self._targets
        prefix_labels = self._shorter
        path = []
        dead_ends = set()
        position = 0
        state = ()
        label = self._longest_at(word, 0)
        while position < len(word):
            if label == _NO_LABEL:
                dead_ends.add(position)
                position -= lengths[path[-1]]
                label = prefix_labels[path.pop()]
                state = targets[path[-1]] if path else ()
            elif (
                bisect_right(state, label) % 2 or position + lengths[label] in dead_ends
            ):
                label = prefix_labels[label]
            else:
                path.append(label)
                position = position + lengths[label]
                state = targets[label]
                label = self._longest_at(word, position)
        return [self._ids[label] for label in path]

    def _longest_at(self, word: bytes, start: int) -> int:
        label = _NO_LABEL
        for end in range(start + 1, len(word) + 1):
            candidate = self._longest.get(word[start:end])
            if candidate is None:
                break
            label = candidate
        return label


def _assign_labels(
    byte_tokens: Sequence[bytes], merges: Sequence[tuple[bytes, bytes]]
) -> tuple[dict[bytes, int], list[tuple[int, int]]]:
    """Return a token-to-label mapping sorted by label, and each merge's excluded label interval."""
    subtree_sizes = dict.fromkeys(byte_tokens, 1)
    for left, right in merges:
        if (
            left not in subtree_sizes
            or right not in subtree_sizes
            or left + right in subtree_sizes
        ):
            raise ValueError(
                f"merge {left!r} {right!r} must make a new token of earlier ones"
            )
        subtree_sizes[left + right] = 1
    for left, right in reversed(merges):
        subtree_sizes[left] += subtree_sizes[left + right]

    # A token's subtree uses the labels from its own up to `free_end`, allocated from the end.
    labels, free_end, num_labels = {}, {}, 0
    for token in byte_tokens:
        labels[token] = num_labels
        free_end[token] = num_labels = num_labels + subtree_sizes[token]
    excluded_intervals = []
    for left, right in merges:
        excluded_intervals.append((labels[right], free_end[right]))
        free_end[left + right] = free_end[left]
        labels[left + right] = free_end[left] = (
            free_end[left] - subtree_sizes[left + right]
        )
    return dict(sorted(labels.items(), key=lambda item: item[1])), excluded_intervals


def _has_arc(state: array, label: int) -> bool:
    return bisect_right(state, label) % 2 == 0


def _remove_arcs(state: array, start: int, stop: int) -> array:
    lo = bisect_left(state, start)
    hi = bisect_right(state, stop)
    new_endpoints = [
        endpoint for endpoint, index in ((start, lo), (stop, hi)) if index % 2 == 0
    ]
    return state[:lo] + array("i", new_endpoints) + state[hi:]


def _build_longest_prefix_labels(labels: Mapping[bytes, int]) -> dict[bytes, int]:
    """Map every token prefix to the label of the longest token that the prefix starts with."""
    prefix_labels = {}
    for token in labels:
        label = _NO_LABEL
        for end in range(1, len(token) + 1):
            label = prefix_labels[token[:end]] = labels.get(token[:end], label)
    return prefix_labels
