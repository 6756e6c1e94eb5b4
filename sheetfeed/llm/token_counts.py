"""Count WordPiece tokens in linear time, without materializing them.

Greedy longest-match tokenization usually backtracks after every piece. Here the vocabulary is a
trie with failure links (Song et al., "Fast WordPiece Tokenization", EMNLP 2021). When a byte cannot
extend the match, the failure link leads to the state for the suffix that remains after the longest
matching pieces are popped. Each link stores only the number of popped pieces.
"""

import string
from collections import deque
from collections.abc import Iterable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from sheetfeed.llm.arrays import Ragged
from sheetfeed.llm.tasks import WorkerSingleton, ragged_udf, to_struct_array, utf8_bytes
from sheetfeed.llm.vocabularies import ENCODING_BATCH_BYTES, read_ranks
from sheetfeed.llm.words import BLANK, character_classes

COUNTS_TYPE = "struct<n_words:bigint,n_tokens:bigint,n_unknown:bigint>"
CONTINUATION_PREFIX = "##"
WORD_START, PIECE_START, NO_STATE = 0, 1, -1


@dataclass(frozen=True)
class WordPieces:
    """A WordPiece vocabulary, split into word-initial and continuation pieces."""

    initial: frozenset[bytes]
    continuing: frozenset[bytes]

    @classmethod
    def from_marked(cls, pieces: Iterable[str]) -> "WordPieces":
        """Build from the lines of a ``vocab.txt``, where ``##`` marks a continuation piece."""
        initial, continuing = set(), set()
        for piece in pieces:
            target_set = (
                continuing if piece.startswith(CONTINUATION_PREFIX) else initial
            )
            target_set.add(piece.removeprefix(CONTINUATION_PREFIX).encode())
        return cls(frozenset(initial), frozenset(continuing))

    @classmethod
    def from_rank_file(cls, path: Path | str) -> "WordPieces":
        """Load from a byte-level vocabulary, where a leading space marks the start of a word.

        Any single byte may also start a word, so no word is out of vocabulary.
        """
        tokens = read_ranks(path)
        initial = {
            t.removeprefix(b" ") for t in tokens if t.startswith(b" ") or len(t) == 1
        }
        return cls(
            frozenset(initial), frozenset(t for t in tokens if not t.startswith(b" "))
        )


class LongestMatchAutomaton:
    """Tries of word-initial and continuation pieces, with failure links into the continuation trie."""

    def __init__(self, initial: Iterable[bytes], continuing: Iterable[bytes]) -> None:
        self._children: list[dict[int, int]] = [{}, {}]
        terminal_states = {self._insert(WORD_START, piece) for piece in initial}
        terminal_states |= {self._insert(PIECE_START, piece) for piece in continuing}
        self._link = [NO_STATE] * len(self._children)
        self._n_popped = [0] * len(self._children)
        queue = deque([WORD_START, PIECE_START])
        while queue:
            parent = queue.popleft()
            for byte, state in self._children[parent].items():
                failure = (
                    (PIECE_START, 1)
                    if state in terminal_states
                    else self._failure(parent, byte)
                )
                self._link[state], self._n_popped[state] = failure
                queue.append(state)

    def count(self, word: bytes) -> int:
        """Return the number of greedy pieces in a word, or 0 if it cannot be fully tokenized."""
        children = self._children
        failure_links = self._link
        n_popped = self._n_popped
        state, n_pieces = WORD_START, 0
        for byte in word:
            while byte not in children[state]:
                n_pieces += n_popped[state]
                if (state := failure_links[state]) == NO_STATE:
                    return 0
            state = children[state][byte]
        while state != PIECE_START:
            n_pieces += n_popped[state]
            if (state := failure_links[state]) == NO_STATE:
                return 0
        return n_pieces

    def _insert(self, state: int, piece: bytes) -> int:
        for byte in piece:
            state = self._children[state].setdefault(byte, len(self._children))
            if state == len(self._children):
                self._children.append({})
        return state

    def _failure(self, parent: int, byte: int) -> tuple[int, int]:
        """Return the failure link of a non-terminal state and the number of pieces it pops."""
        state = self._link[parent]
        n_popped = self._n_popped[parent]
        while state != NO_STATE:
            if byte in self._children[state]:
                return self._children[state][byte], n_popped
            state, n_popped = self._link[state], n_popped + self._n_popped[state]
        return NO_STATE, 0


def count_tokens(text: Column | str, vocab: WordPieces) -> Column:
    """Return a struct column of a text's ``n_words``, ``n_tokens`` and ``n_unknown``.

    Words are split on whitespace, and each ASCII punctuation mark is a separate word. A word that
    cannot be tokenized counts as one unknown token. There is no limit on word length. Null or empty
    text gives zero for all three counts.
    """
    automaton = WorkerSingleton(LongestMatchAutomaton, vocab.initial, vocab.continuing)

    def count_batch(texts: Ragged) -> pa.StructArray:
        words, offsets = _split_words_and_punctuation(texts)
        encoded = pc.dictionary_encode(words)
        counts = np.fromiter(
            map(automaton.get().count, encoded.dictionary.to_pylist()), np.int64
        )
        n_pieces = counts[encoded.indices.to_numpy()]
        n_unknown = Ragged(n_pieces == 0, offsets).sums()
        n_tokens = Ragged(n_pieces, offsets).sums() + n_unknown
        return to_struct_array(
            n_words=np.diff(offsets), n_tokens=n_tokens, n_unknown=n_unknown
        )

    return ragged_udf(count_batch, COUNTS_TYPE, ENCODING_BATCH_BYTES)(utf8_bytes(text))


def _split_words_and_punctuation(texts: Ragged) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return a flat array of all words and each text's offsets into it."""
    is_non_space = character_classes(texts.values) != BLANK
    is_punctuation = np.zeros(256, bool)
    is_punctuation[list(string.punctuation.encode())] = True
    is_word_byte = is_non_space & ~is_punctuation[texts.values]
    continues_word = np.zeros(len(is_word_byte) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[texts.offsets] = False
    is_start = is_non_space & ~continues_word[:-1]
    words = Ragged(
        texts.values[is_non_space],
        np.flatnonzero(np.append(is_start[is_non_space], True)),
    )
    return words.to_binary(), np.flatnonzero(is_start).searchsorted(texts.offsets)
