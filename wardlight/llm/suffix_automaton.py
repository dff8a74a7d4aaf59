"""Suffix automaton construction and vectorised greedy parsing of texts into matching phrases."""

from array import array
from itertools import chain
from typing import NamedTuple

import numpy as np


class Windows(NamedTuple):
    """Texts split into windows and interleaved, so that one array operation advances all of them.

    `data` holds every window's first byte, then every second byte, and so on. `widths` is the number
    of active windows at each step, and `owners` is each window's text index, longest window first.
    """

    n_texts: int
    owners: np.ndarray
    widths: list[int]
    data: np.ndarray

    @classmethod
    def cut(cls, texts: list[bytes], window_size: int) -> "Windows":
        """Split each text into consecutive `window_size`-byte windows; the last may be shorter."""
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        n_windows = -(-sizes // window_size)
        text_indices = np.repeat(np.arange(len(texts)), n_windows)
        offsets = (
            np.arange(len(text_indices))
            - (np.cumsum(n_windows) - n_windows)[text_indices]
        ) * window_size
        lengths = np.minimum(sizes[text_indices] - offsets, window_size)
        order = np.argsort(-lengths)
        starts = ((np.cumsum(sizes) - sizes)[text_indices] + offsets)[order]
        widths = np.searchsorted(
            -lengths[order], -np.arange(lengths.max(initial=0))
        ).tolist()
        buffer = np.frombuffer(b"".join(texts), np.uint8)
        bytes_by_step = [
            buffer[step:].take(starts[:width]) for step, width in enumerate(widths)
        ]
        return cls(
            len(texts),
            text_indices[order],
            widths,
            np.concatenate([buffer[:0], *bytes_by_step]),
        )


class SuffixAutomaton(NamedTuple):
    """The transitions of the minimal automaton whose paths from state 0 are a text's substrings.

    A text of n bytes gives at most 2n states and 3n transitions (Blumer et al., 1985). Transitions
    are sorted by source state.
    """

    sources: np.ndarray
    symbols: np.ndarray
    targets: np.ndarray

    @classmethod
    def of(cls, text: bytes) -> "SuffixAutomaton":
        """Build the automaton of a non-empty text, one byte at a time."""
        # Edge labels and targets per state; a dict per state would use several times the memory.
        edge_labels, edge_targets = [b""], [array("i")]
        suffix_link = array("i", [-1])
        max_length = array("i", [0])
        last = 0
        for byte in text:
            state, last = last, len(edge_targets)
            edge_labels.append(b"")
            edge_targets.append(array("i"))
            suffix_link.append(0)
            max_length.append(max_length[state] + 1)
            while state >= 0 and byte not in edge_labels[state]:
                edge_labels[state] += byte.to_bytes()
                edge_targets[state].append(last)
                state = suffix_link[state]
            if state < 0:
                continue
            suffix_link[last] = next_state = edge_targets[state][
                edge_labels[state].index(byte)
            ]
            if max_length[next_state] > max_length[state] + 1:
                clone = len(edge_targets)
                edge_labels.append(edge_labels[next_state])
                edge_targets.append(edge_targets[next_state][:])
                suffix_link.append(suffix_link[next_state])
                max_length.append(max_length[state] + 1)
                suffix_link[next_state] = suffix_link[last] = clone
                while (
                    state >= 0
                    and edge_targets[state][i := edge_labels[state].index(byte)]
                    == next_state
                ):
                    edge_targets[state][i] = clone
                    state = suffix_link[state]
        sources = np.repeat(
            np.arange(len(edge_targets), dtype=np.int32), list(map(len, edge_targets))
        )
        symbols, targets = (
            np.fromiter(chain(*part), np.int32) for part in (edge_labels, edge_targets)
        )
        return cls(sources, symbols, targets)

    def count_phrases(self, windows: Windows) -> np.ndarray:
        """Count the phrases in each text using greedy longest-match parsing.

        A byte outside the automaton's alphabet counts as its own phrase.
        """
        byte_to_column, ranks, next_states = self._parsing_tables()
        transition_ids = np.zeros(len(windows.owners), np.int32)
        phrase_counts = np.zeros(len(windows.owners), np.int32)
        offset = 0
        for width in windows.widths:
            step_bytes = windows.data[offset : offset + width].tobytes()
            columns = np.frombuffer(step_bytes.translate(byte_to_column), np.uint8)
            row_offsets, bases = next_states.take(transition_ids[:width], axis=0).T
            rank = ranks.take(row_offsets + columns)
            transition_ids = np.maximum(columns, (bases + rank) * (rank > 0))
            phrase_counts[:width] += rank == 0
            offset += width
        return np.bincount(windows.owners, phrase_counts, windows.n_texts)

    def _parsing_tables(self) -> tuple[bytes, np.ndarray, np.ndarray]:
        """Build the byte-to-column map, flat rank table, and each transition's target row and base.

        Each known byte has a column, and column 0 covers all others. The first transition ids, one
        per column, start a new phrase with that byte; the automaton's transitions follow. A state's
        row ranks its transitions from 1, or holds 0 for a missing one, and its base plus a rank is
        the transition id. Only branching states have their own row; the others share one per column.
        """
        out_degrees = np.bincount(
            self.sources, minlength=self.targets.max() + 1
        ).astype(np.int32)
        edge_offsets = np.cumsum(out_degrees, dtype=np.int32) - out_degrees
        # State 0 has a transition for every known byte.
        n_columns = int(out_degrees[0]) + 1
        byte_to_column = np.zeros(256, np.uint8)
        byte_to_column[self.symbols[: n_columns - 1]] = np.arange(1, n_columns)
        columns = byte_to_column.take(self.symbols)
        branching_rows = n_columns - 1 + np.cumsum(out_degrees > 1, dtype=np.int32)
        row_offsets = n_columns * np.where(
            out_degrees > 1,
            branching_rows,
            out_degrees * columns.take(edge_offsets, mode="clip"),
        )
        ranks = np.zeros(row_offsets.max() + n_columns, np.uint8)
        edge_ranks = np.arange(1, len(columns) + 1, dtype=np.int32) - edge_offsets.take(
            self.sources
        )
        ranks[row_offsets.take(self.sources) + columns] = edge_ranks
        states = np.stack([row_offsets, n_columns - 1 + edge_offsets], axis=1)
        next_states = states.take(
            np.append(self.targets[: n_columns - 1], self.targets), axis=0
        )
        return byte_to_column.tobytes(), ranks, np.pad(next_states, [(1, 0), (0, 0)])
