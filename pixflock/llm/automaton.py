"""A word-level suffix automaton (Blumer et al. 1985) for computing matching statistics."""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import zstandard

from pixflock.llm import arrays


class Match(NamedTuple):
    """A ``length``-word match ending at ``end`` in the query and ``source_end`` in the source (both exclusive)."""

    end: int
    length: int
    source_end: int


def build_automaton(
    words: Sequence[bytes], min_length: int
) -> tuple[bytes, list[Match]]:
    """Return the serialized automaton of ``words`` and their maximal matches against earlier words.

    Matches have at least ``min_length`` words. Words must not contain spaces. State ``n`` represents the first
    ``n`` words and clones are numbered after those states, which makes most of the tables highly compressible.
    """
    vocabulary = {word: word_id for word_id, word in enumerate(dict.fromkeys(words))}
    edges = [{} for _ in range(len(words) + 1)]
    length = list(range(len(words) + 1))
    first_end = length.copy()
    suffix_link = [-1] * len(length)
    repeats = []
    for new_state, symbol in enumerate(map(vocabulary.__getitem__, words), 1):
        state = new_state - 1
        while state >= 0 and symbol not in edges[state]:
            edges[state][symbol] = new_state
            state = suffix_link[state]
        target = edges[state][symbol] if state >= 0 else 0
        if state >= 0 and length[target] != length[state] + 1:
            clone = len(edges)
            edges.append(edges[target].copy())
            length.append(length[state] + 1)
            first_end.append(first_end[target])
            suffix_link.append(suffix_link[target])
            while state >= 0 and edges[state][symbol] == target:
                edges[state][symbol] = clone
                state = suffix_link[state]
            suffix_link[target] = target = clone
        suffix_link[new_state] = target
        if length[target] >= min_length:
            if repeats and repeats[-1][:2] == (new_state - 1, length[target] - 1):
                repeats.pop()
            repeats.append(Match(new_state, length[target], first_end[target]))

    degrees = np.fromiter(map(len, edges), np.int64)
    states = np.arange(len(edges))
    tables = (
        degrees,
        np.fromiter(chain.from_iterable(edges), np.int64),
        np.fromiter(chain.from_iterable(map(dict.values, edges)), np.int64)
        ^ (states + 1).repeat(degrees),
        np.array(suffix_link),
        np.where(states <= len(words), 0, length),
        np.where(states <= len(words), 0, first_end),
    )
    packed = zstandard.compress(b" ".join(vocabulary), 1), *map(arrays.pack, tables)
    return pickle.dumps(packed), repeats


class SuffixAutomaton:
    """A read-only automaton deserialized from the output of :func:`build_automaton`."""

    def __init__(self, packed: bytes):
        packed_vocab, *tables = pickle.loads(packed)
        degrees, symbols, targets, suffix_link, length, first_end = map(
            arrays.unpack, tables
        )
        self._symbols = {
            word: word_id
            for word_id, word in enumerate(
                zstandard.decompress(packed_vocab).split(b" ")
            )
        }
        states = np.arange(len(degrees))
        keys = states.repeat(degrees) * len(self._symbols) + symbols
        self._edges = dict(
            zip(keys.tolist(), (targets ^ (states + 1).repeat(degrees)).tolist())
        )
        self._link = suffix_link.tolist()
        self._length, self._first_end = (
            np.where(table > 0, table, states).tolist() for table in (length, first_end)
        )

    def maximal_matches(
        self, words: Sequence[bytes], min_length: int
    ) -> Iterator[Match]:
        """Yield, left to right, matches of at least ``min_length`` words that cannot be extended on either side.

        The matching statistic of a position is the length of the longest match that ends there. A match is
        maximal when the statistic does not increase by one at the next position.
        """
        get_transition = self._edges.get
        vocab_size = len(self._symbols)
        state = 0
        match_length = 0
        for position, symbol in enumerate(chain(map(self._symbols.get, words), [None])):
            target = (
                None if symbol is None else get_transition(state * vocab_size + symbol)
            )
            if target is None:
                if match_length >= min_length:
                    yield Match(position, match_length, self._first_end[state])
                if symbol is None:
                    state = match_length = 0
                    continue
                while target is None:
                    state = self._link[state]
                    target = get_transition(state * vocab_size + symbol)
                match_length = self._length[state]
            state, match_length = target, match_length + 1
