r"""Split texts into pre-tokens for byte-level BPE, without a regular expression.

The pre-tokens are the matches of GPT-2's pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point is mapped to a symbol that encodes its character class and the pattern's lookahead.
Each symbol defines a transition function of a finite-state machine. Function composition is
associative, so a prefix scan computes the state at every position in a logarithmic number of array
operations.
"""

import numpy as np

from sheetfeed.llm.arrays import Ragged
from sheetfeed.llm.words import (
    BLANK,
    LETTER,
    NUMBER,
    OTHER,
    character_classes,
    character_widths,
)

# Symbols in addition to the four character classes: a space, or other whitespace, before
# non-whitespace; an apostrophe before a one- or two-letter suffix; a UTF-8 continuation byte.
LAST_SPACE, LAST_BLANK, SHORT_CONTRACTION, LONG_CONTRACTION, INSIDE = range(4, 9)
N_SYMBOLS = 9
# States in addition to being in a run of one class: after a complete pre-token; after a pre-token's
# leading space; with one or two letters of a contraction remaining.
FINISHED, AFTER_SPACE, ONE_TO_GO, TWO_TO_GO = range(4, 8)
N_STATES = 8

CONTRACTION_SUFFIXES = {
    SHORT_CONTRACTION: (b"s", b"t", b"m", b"d"),
    LONG_CONTRACTION: (b"re", b"ve", b"ll"),
}


class Pretokenizer:
    """GPT-2 pre-tokenizer backed by lookup tables of transition functions and their compositions."""

    def __init__(self) -> None:
        transitions = [
            [_transition(state, symbol) for state in range(N_STATES)]
            for symbol in range(N_SYMBOLS)
        ]
        # A text's first symbol is offset by N_SYMBOLS. It resets the state and starts a pre-token.
        transitions += [[(row[FINISHED][0], True)] * N_STATES for row in transitions]
        self._starts_piece = np.array(
            [[is_start for _, is_start in row] for row in transitions]
        ).ravel()
        functions = [tuple(state for state, _ in row) for row in transitions]
        while new_functions := {
            _compose(f, g) for f in functions for g in functions
        }.difference(functions):
            functions += sorted(new_functions)
        self._applied = np.array(functions, np.uint8).ravel()
        self._composed = np.zeros(2**16, np.uint8)
        for i, first in enumerate(functions):
            for j, second in enumerate(functions):
                self._composed[i | j << 8] = functions.index(_compose(first, second))

    def split(self, texts: Ragged) -> Ragged:
        """Return the same bytes with one row per pre-token. Pre-tokens never cross text boundaries."""
        symbols = _classify_symbols(texts)
        symbols[texts.offsets[:-1][texts.lengths > 0]] += N_SYMBOLS
        is_start = self._starts_piece[
            _table_index(symbols, self._states_before(symbols))
        ]
        return Ragged(texts.values, np.flatnonzero(np.append(is_start, True)))

    def _states_before(self, functions: np.ndarray) -> np.ndarray:
        """Run an exclusive prefix scan: compose adjacent pairs, recurse, then fill in odd positions."""
        n = len(functions)
        if n < 2:
            return np.full(n, FINISHED, np.uint8)
        if n % 2:
            functions = np.append(functions, np.uint8(INSIDE))
        states = np.empty_like(functions)
        states[::2] = self._states_before(self._composed[functions.view("<u2")])
        states[1::2] = self._applied[_table_index(functions[::2], states[::2])]
        return states[:n]


def _transition(state: int, symbol: int) -> tuple[int, bool]:
    """Return the next state and whether the symbol starts a pre-token."""
    if symbol == INSIDE:
        return state, False
    if symbol == LETTER and state in (ONE_TO_GO, TWO_TO_GO):
        return (FINISHED if state == ONE_TO_GO else ONE_TO_GO), False
    if symbol in (LETTER, NUMBER, OTHER):
        return symbol, state not in (symbol, AFTER_SPACE)
    if symbol in CONTRACTION_SUFFIXES:
        if state in (OTHER, AFTER_SPACE):
            return OTHER, False
        return (ONE_TO_GO if symbol == SHORT_CONTRACTION else TWO_TO_GO), True
    if symbol == BLANK:
        return BLANK, state != BLANK
    return (AFTER_SPACE if symbol == LAST_SPACE else FINISHED), True


def _compose(first: tuple[int, ...], second: tuple[int, ...]) -> tuple[int, ...]:
    return tuple(second[state] for state in first)


def _table_index(functions: np.ndarray, states: np.ndarray) -> np.ndarray:
    return functions.astype(np.uint16) * N_STATES + states


def _classify_symbols(texts: Ragged) -> np.ndarray:
    data = texts.values
    symbols = character_classes(data)
    symbols[data & 0xC0 == 0x80] = INSIDE
    # Whether each position belongs to the same text as the previous position.
    in_same_text = np.ones(len(data) + 4, bool)
    in_same_text[texts.offsets] = in_same_text[len(data) :] = False

    whitespace = np.flatnonzero(symbols == BLANK)
    next_positions = whitespace + character_widths(data[whitespace])
    last_whitespace = whitespace[
        in_same_text[next_positions]
        & (symbols.take(next_positions, mode="clip") != BLANK)
    ]
    symbols[last_whitespace] = np.where(
        data[last_whitespace] == ord(" "), LAST_SPACE, LAST_BLANK
    )

    apostrophes = np.flatnonzero(data == ord("'"))
    for symbol, suffixes in CONTRACTION_SUFFIXES.items():
        for suffix in suffixes:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[
                    in_same_text[matches + offset]
                    & (data.take(matches + offset, mode="clip") == letter)
                ]
            symbols[matches] = symbol
    return symbols
