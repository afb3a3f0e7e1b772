"""Suffix automaton for vectorized, greedy longest-match parsing of many texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Pads a block after the end of its text. This byte never occurs in UTF-8.
PADDING_BYTE = 0xFF


@dataclass(frozen=True)
class SuffixAutomaton:
    """The minimal automaton whose paths from state 0 match exactly the substrings of a text."""

    text_length: int
    sources: np.ndarray
    symbols: np.ndarray
    targets: np.ndarray

    @classmethod
    def of(cls, text: bytes) -> SuffixAutomaton:
        """Build the automaton byte by byte in linear time, following Blumer et al. (1985)."""
        transitions: list[dict[int, int]] = [{}]
        suffix_links, max_lengths, last = [-1], [0], 0
        for symbol in text:
            state, last = last, len(transitions)
            transitions.append({})
            suffix_links.append(0)
            max_lengths.append(max_lengths[state] + 1)
            while state >= 0 and symbol not in transitions[state]:
                transitions[state][symbol] = last
                state = suffix_links[state]
            if state < 0:
                continue
            target = suffix_links[last] = transitions[state][symbol]
            if max_lengths[target] > max_lengths[state] + 1:
                clone = len(transitions)
                transitions.append(dict(transitions[target]))
                suffix_links.append(suffix_links[target])
                max_lengths.append(max_lengths[state] + 1)
                suffix_links[target] = suffix_links[last] = clone
                while state >= 0 and transitions[state][symbol] == target:
                    transitions[state][symbol] = clone
                    state = suffix_links[state]
        edges = [
            (state, *edge)
            for state, outgoing in enumerate(transitions)
            for edge in outgoing.items()
        ]
        return cls(len(text), *np.array(edges, np.int32).reshape(-1, 3).T)

    def count_phrases(self, blocks: np.ndarray) -> np.ndarray:
        """Count the phrases in the greedy parse of each column of a byte matrix.

        A phrase is the longest substring of the automaton's text that matches from the end of the
        previous phrase, or else a single unknown byte. All columns are parsed in lockstep.
        """
        byte_to_column, table, start_offset = self._parsing_table()
        state_offsets = np.full(blocks.shape[1], start_offset, np.int32)
        phrase_counts = np.zeros(blocks.shape[1], np.int32)
        for row in blocks:
            entries = table.take(state_offsets + byte_to_column.take(row))
            phrase_counts += entries & 1
            state_offsets = entries >> 1
        return phrase_counts

    def _parsing_table(self) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the byte-to-column mapping, flat transition table and start state offset.

        Each entry is twice the next state's row offset, plus 1 if a new phrase starts. An extra
        state with no edges is used before the first byte and after an unknown byte. The table is
        rebuilt on each call, so a worker holds only one at a time for any number of automata.
        """
        alphabet = np.flatnonzero(np.bincount(self.symbols))
        unknown_column = len(alphabet)
        padding_column = len(alphabet) + 1
        width = len(alphabet) + 2
        byte_to_column = np.full(256, unknown_column, np.int32)
        byte_to_column[alphabet], byte_to_column[PADDING_BYTE] = (
            np.arange(unknown_column),
            padding_column,
        )
        columns = byte_to_column[self.symbols]
        no_match_state = self.targets.max(initial=0) + 1
        restart_row = np.full(width, no_match_state, np.int32)
        restart_row[columns[self.sources == 0]] = self.targets[self.sources == 0]
        restart_row = 2 * width * restart_row + (np.arange(width) != padding_column)
        table = np.tile(restart_row, no_match_state + 1)
        table[self.sources * width + columns] = 2 * width * self.targets
        return byte_to_column, table, no_match_state * width
