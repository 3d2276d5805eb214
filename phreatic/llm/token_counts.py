"""Count WordPiece tokens in linear time without materializing them.

Implements the LinMaxMatch automaton from Song et al., "Fast WordPiece Tokenization" (2021). The paper stores
the tokens popped by each failure link; this implementation stores only their count.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from phreatic.llm.columns import valid_utf8_text, with_struct_fields
from phreatic.llm.resources import WorkerSingleton
from phreatic.llm.words import TokenizedTexts

CONTINUATION_PREFIX = "##"

# BERT-style pre-tokenization: split on whitespace and treat each punctuation mark or ASCII symbol as its own word.
_PUNCTUATION = r"\p{P}!-/:-@\[-`{-~"
_WORD_PATTERN = regex.compile(rf"[{_PUNCTUATION}]|[^\s{_PUNCTUATION}]+")

_COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")
_CHUNK_CACHE_SIZE = 2**18
_MAX_CACHED_CHUNK_LENGTH = 40
_WORD_ROOT, _CONTINUATION_ROOT = 0, 1


class WordPieceAutomaton:
    """Vocabulary trie with failure links that counts tokens under greedy longest-match tokenization.

    Each state represents the characters consumed but not yet assigned to a token. When the next character has no
    transition, the failure link pops the tokens that greedy matching would emit from the prefix and moves to the
    state for the remaining suffix. The input is read once, without backtracking.
    """

    def __init__(self, vocabulary: Iterable[str]) -> None:
        self._edges: list[dict[str, int]] = [{}, {}]
        terminal_states = {self._insert(token) for token in vocabulary}
        self._failure: list[int | None] = [None] * len(self._edges)
        self._n_popped = [0] * len(self._edges)
        queue = deque([_WORD_ROOT, _CONTINUATION_ROOT])
        while queue:
            parent = queue.popleft()
            for character, state in self._edges[parent].items():
                if state in terminal_states:
                    self._failure[state], self._n_popped[state] = _CONTINUATION_ROOT, 1
                else:
                    self._failure[state], n_popped = self._step(
                        self._failure[parent], character
                    )
                    self._n_popped[state] = self._n_popped[parent] + n_popped
                queue.append(state)

    def count(self, word: str) -> int | None:
        """Return the token count of a non-empty word, or None if greedy matching cannot tokenize it."""
        state, n_tokens = _WORD_ROOT, 0
        for character in word:
            state, n_popped = self._step(state, character)
            n_tokens += n_popped
        while state is not None and state != _CONTINUATION_ROOT:
            state, n_tokens = self._failure[state], n_tokens + self._n_popped[state]
        return None if state is None else n_tokens

    def _insert(self, token: str) -> int:
        state = (
            _CONTINUATION_ROOT if token.startswith(CONTINUATION_PREFIX) else _WORD_ROOT
        )
        for character in token.removeprefix(CONTINUATION_PREFIX):
            state = self._edges[state].setdefault(character, len(self._edges))
            if state == len(self._edges):
                self._edges.append({})
        return state

    def _step(self, state: int | None, character: str) -> tuple[int | None, int]:
        n_popped = 0
        while state is not None:
            if (next_state := self._edges[state].get(character)) is not None:
                return next_state, n_popped
            state, n_popped = self._failure[state], n_popped + self._n_popped[state]
        return None, n_popped


def read_vocabulary(path: str | Path) -> list[str]:
    """Load a WordPiece vocabulary from a text file with one token per line, or a SentencePiece ``.model`` file.

    SentencePiece marks word-initial tokens rather than continuation tokens, so its pieces are converted.
    Unmarked single-character pieces are included in both forms.
    """
    path = Path(path)
    if path.suffix != ".model":
        return path.read_text(encoding="utf-8").split()
    model = SentencePieceProcessor(model_file=str(path))
    special_checks = (model.is_control, model.is_unknown, model.is_byte)
    pieces = [
        model.id_to_piece(index)
        for index in range(len(model))
        if not any(check(index) for check in special_checks)
    ]
    initial_tokens = {
        piece.lstrip("▁")
        for piece in pieces
        if piece.startswith("▁") or len(piece) == 1
    }
    continuation_tokens = {
        CONTINUATION_PREFIX + piece for piece in pieces if not piece.startswith("▁")
    }
    return sorted(initial_tokens - {""} | continuation_tokens)


def count_tokens(docs: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` to ``docs`` using a WordPiece vocabulary, without a shuffle.

    A word that cannot be tokenized counts as one unknown token. There is no maximum word length. Null or empty
    text has zero words, and ``doc_id`` is not used. Duplicate rows and other columns are preserved, existing
    count columns are overwritten, and empty input produces empty output.
    """
    counter = WorkerSingleton(docs.sparkSession, _make_chunk_counter, list(vocabulary))

    def count_batch(texts: pa.Array) -> pa.Array:
        chunks = TokenizedTexts.of(texts)
        chunk_counts = np.array(
            list(map(counter.get(), chunks.terms.to_pylist()))
        ).reshape(-1, len(_COUNT_COLUMNS))
        return pa.StructArray.from_arrays(
            [chunks.total(counts) for counts in chunk_counts.T], _COUNT_COLUMNS
        )

    return with_struct_fields(
        docs,
        F.arrow_udf(count_batch, ", ".join(f"{name} long" for name in _COUNT_COLUMNS))(
            valid_utf8_text()
        ),
    )


def _make_chunk_counter(vocabulary: list[str]) -> Callable[[str], tuple[int, int, int]]:
    """Build a function that returns ``(n_words, n_tokens, n_unknown)`` for a whitespace-delimited chunk."""
    automaton = WordPieceAutomaton(vocabulary)

    def count_chunk(chunk: str) -> tuple[int, int, int]:
        token_counts = [automaton.count(word) for word in _WORD_PATTERN.findall(chunk)]
        return (
            len(token_counts),
            sum(n_tokens or 1 for n_tokens in token_counts),
            token_counts.count(None),
        )

    count_cached = lru_cache(_CHUNK_CACHE_SIZE)(count_chunk)
    return lambda chunk: (
        count_cached(chunk)
        if len(chunk) <= _MAX_CACHED_CHUNK_LENGTH
        else count_chunk(chunk)
    )
