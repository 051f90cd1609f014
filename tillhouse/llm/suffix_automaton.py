"""A word-level suffix automaton for finding the spans of a passage that also occur in a set of reference passages."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Sequence


class SuffixAutomaton:
    """Accepts every contiguous word sequence in an indexed passage and records where its first occurrence ends.

    Passage ids define the corpus order, with smaller ids coming first.
    """

    def __init__(self, passages: Iterable[tuple[int, Sequence[bytes]]]) -> None:
        self._places, self._starts, words = [], [0], []
        for passage_id, passage in sorted(passages):
            words += [*passage, None]
            self._places.append(passage_id)
            self._starts.append(len(words))

        # Online construction (Blumer et al., 1985). The None separator equals no word, so no match spans two passages.
        transitions = [{}]
        suffix_links = [-1]
        max_lengths = [0]
        first_ends = [-1]
        last = 0
        for position, word in enumerate(words):
            state, last = last, len(transitions)
            transitions.append({})
            suffix_links.append(0)
            max_lengths.append(position + 1)
            first_ends.append(position)
            while (
                state >= 0
                and (next_state := transitions[state].setdefault(word, last)) == last
            ):
                state = suffix_links[state]
            if state < 0:
                continue
            if max_lengths[next_state] == max_lengths[state] + 1:
                suffix_links[last] = next_state
                continue
            clone = len(transitions)
            transitions.append(transitions[next_state].copy())
            suffix_links.append(suffix_links[next_state])
            max_lengths.append(max_lengths[state] + 1)
            first_ends.append(first_ends[next_state])
            suffix_links[next_state] = suffix_links[last] = clone
            while state >= 0 and transitions[state][word] == next_state:
                transitions[state][word] = clone
                state = suffix_links[state]
        self._states = transitions, suffix_links, max_lengths, first_ends

    def repeated_spans(
        self, passage_id: int, words: Sequence[bytes], min_words: int
    ) -> list[tuple[int, int]]:
        """Return the (start, end) of each maximal span of at least `min_words` words with an earlier indexed occurrence.

        Makes a single pass over the words, tracking the matching statistic: the length of the longest match
        ending at the current word. A passage that is itself indexed can also match its own earlier words.
        """
        transitions, suffix_links, max_lengths, first_ends = self._states
        rank = bisect_left(self._places, passage_id)
        cutoff = self._starts[rank]
        is_indexed = self._places[rank : rank + 1] == [passage_id]
        spans, state, match_length = [], 0, 0
        for position, word in enumerate([*words, b""]):
            next_state = transitions[state].get(word)
            if next_state is None or first_ends[next_state] >= cutoff:
                if match_length >= min_words:
                    spans.append((position - match_length, position))
                while state and (
                    next_state is None or first_ends[next_state] >= cutoff
                ):
                    state = suffix_links[state]
                    match_length = max_lengths[state]
                    next_state = transitions[state].get(word)
                if next_state is None or first_ends[next_state] >= cutoff:
                    match_length, next_state = -1, 0
            state = next_state
            match_length += 1
            cutoff += is_indexed
        return spans
