"""A word-level suffix automaton (Blumer et al., 1985) that tracks the first occurrence of each substring."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Sequence


class SuffixAutomaton:
    """Recognizes every contiguous word sequence in the passages, given as (doc_order, words) by ascending doc_order."""

    def __init__(self, passages: Iterable[tuple[int, Sequence[Hashable]]]):
        transitions: list[dict] = [{}]
        suffix_links, lengths, first_seen = [-1], [0], [0]
        last = 0
        for doc_order, words in passages:
            # The None separator never occurs in text, so matches cannot cross passage boundaries.
            for word in (*words, None):
                state, last = last, len(transitions)
                transitions.append({})
                suffix_links.append(0)
                lengths.append(lengths[state] + 1)
                first_seen.append(doc_order)
                while (
                    state >= 0
                    and (target := transitions[state].setdefault(word, last)) == last
                ):
                    state = suffix_links[state]
                if state < 0:
                    continue
                if lengths[target] == lengths[state] + 1:
                    suffix_links[last] = target
                    continue
                clone = len(transitions)
                transitions.append(transitions[target].copy())
                suffix_links.append(suffix_links[target])
                lengths.append(lengths[state] + 1)
                first_seen.append(first_seen[target])
                suffix_links[last] = suffix_links[target] = clone
                while state >= 0 and transitions[state][word] == target:
                    transitions[state][word] = clone
                    state = suffix_links[state]
        self._moves = transitions
        self._links = suffix_links
        self._lengths = lengths
        self._places = first_seen

    def matching_statistics(
        self, words: Iterable[Hashable], doc_order: int
    ) -> list[int]:
        """Return the length of the longest match ending at each word, considering only passages before `doc_order`."""
        transitions = self._moves
        suffix_links = self._links
        lengths = self._lengths
        first_seen = self._places
        state, match_length, statistics = 0, 0, []
        for word in words:
            while True:
                target = transitions[state].get(word)
                if target and first_seen[target] < doc_order:
                    state, match_length = target, match_length + 1
                    break
                if not state:
                    break
                state = suffix_links[state]
                match_length = lengths[state]
            statistics.append(match_length)
        return statistics
