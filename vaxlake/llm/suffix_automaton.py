"""A suffix automaton over words (Blumer et al., 1985), for matching statistics."""

from collections.abc import Hashable, Iterable, Sequence

# Per state: transitions, suffix link, longest string length, and longest repeated suffix length.
Automaton = tuple[list[dict], list[int], list[int], list[int]]


def build_automaton(passages: Iterable[tuple[Sequence[Hashable], int]]) -> Automaton:
    """Build a suffix automaton from passages given as (words, occurrence count) pairs."""
    transitions = [{}]
    links = [-1]
    lengths = [0]
    repeated = [True]
    last = 0
    for passage_index, (words, occurrences) in enumerate(passages):
        is_duplicate = occurrences > 1
        # Use the index as a unique non-word separator so that matches cannot span passages.
        for word in (passage_index, *words) if passage_index else words:
            state, last = last, len(transitions)
            transitions.append({})
            links.append(0)
            lengths.append(lengths[state] + 1)
            repeated.append(is_duplicate)
            while state >= 0 and word not in transitions[state]:
                transitions[state][word] = last
                state = links[state]
            if state < 0:
                continue
            next_state = transitions[state][word]
            if lengths[next_state] == lengths[state] + 1:
                links[last], repeated[next_state] = next_state, True
                continue
            clone = len(transitions)
            transitions.append(transitions[next_state].copy())
            links.append(links[next_state])
            lengths.append(lengths[state] + 1)
            repeated.append(True)
            links[next_state] = links[last] = clone
            while state >= 0 and transitions[state][word] == next_state:
                transitions[state][word] = clone
                state = links[state]
    repeat_lengths = [
        length if is_repeated else lengths[link]
        for length, is_repeated, link in zip(lengths, repeated, links)
    ]
    return transitions, links, lengths, repeat_lengths


def compute_matching_statistics(
    automaton: Automaton, words: Iterable[Hashable]
) -> list[int]:
    """Return the length of the longest match ending at each word that is indexed at least twice."""
    transitions, links, lengths, repeat_lengths = automaton
    state = match_length = 0
    match_lengths = []
    for word in words:
        while (next_state := transitions[state].get(word)) is None and state:
            state = links[state]
            match_length = lengths[state]
        if next_state is not None:
            state, match_length = next_state, match_length + 1
        match_lengths.append(
            match_length
            if match_length < repeat_lengths[state]
            else repeat_lengths[state]
        )
    return match_lengths


def find_maximal_spans(
    match_lengths: Sequence[int], min_length: int
) -> list[list[int]]:
    """Return the merged [start, end) word spans covered by matches of at least `min_length`."""
    spans: list[list[int]] = []
    for end, length in enumerate(match_lengths[min_length - 1 :], min_length):
        if length >= min_length:
            if spans and end - length <= spans[-1][1]:
                spans[-1][1] = end
            else:
                spans.append([end - length, end])
    return spans
