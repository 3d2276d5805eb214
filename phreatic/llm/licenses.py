"""Detect license text using templates compiled into word-level automata.

A template is text with two kinds of region, following the SPDX matching guidelines:

- ``<<beginOptional>>...<<endOptional>>`` must match in full or be absent. Optional regions can be nested.
- ``<<var;name="...";match="...">>`` matches any number of words that, lowercased and joined by single spaces,
  match the regular expression. To limit the length of a variable region, put the bound in that expression.

All other text is mandatory and must match word for word. Words are runs of digits, letters and non-ASCII
characters, so matching ignores ASCII case, punctuation, comment markers and line breaks.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phreatic.llm.columns import valid_utf8_text, with_struct_fields
from phreatic.llm.license_templates import LICENSE_TEMPLATES
from phreatic.llm.words import normalize_text

# The score is the confidence that a text declares a license rather than just mentioning one. Its distance from 1
# halves each time this many more fixed words match.
_SCORE_HALF_LIFE_WORDS = 4

_MARKUP_PATTERN = re.compile(r"<<(.*?)>>", re.DOTALL)
_VARIABLE_PATTERN = re.compile(
    r'var;name="(?P<name>[^"]*)"(;original="[^"]*")?;match="(?P<match>.*)"', re.DOTALL
)
_SCAN_SCHEMA = """
    n_words long, labels array<string>, score double,
    matches array<struct<label: string, start: long, end: long, n_fixed: long, fields: map<string, string>>>
"""
_MATCH_TYPE = pa.struct(
    {"label": pa.string()}
    | dict.fromkeys(("start", "end", "n_fixed"), pa.int64())
    | {"fields": pa.map_(pa.string(), pa.string())}
)
_SCAN_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "labels": pa.list_(pa.string()),
        "score": pa.float64(),
        "matches": pa.list_(_MATCH_TYPE),
    }
)


class _TokenizedText:
    """The words of a text, with caches for the automaton's repeated lookups."""

    def __init__(self, words: list[bytes]) -> None:
        self.words = words
        self._starts: dict[tuple[bytes, ...], list[int]] = {}

    def starts_of(self, run: tuple[bytes, ...]) -> list[int]:
        """Return the start position of every occurrence of the word sequence ``run``."""
        if run not in self._starts:
            self._starts[run] = [
                pos
                for pos, word in enumerate(self.words)
                if word == run[0] and self.has(run, pos)
            ]
        return self._starts[run]

    def has(self, run: tuple[bytes, ...], start: int) -> bool:
        """Return whether the word sequence ``run`` occurs at position ``start``."""
        return start >= 0 and tuple(self.words[start : start + len(run)]) == run

    def region(self, start: int, end: int) -> memoryview:
        """Return a zero-copy view of the words in ``[start, end)``, joined by spaces."""
        joined, offsets = self._joined
        return joined[offsets[start] : max(offsets[start], offsets[end] - 1)]

    @cached_property
    def _joined(self) -> tuple[memoryview, list[int]]:
        return memoryview(b" ".join(self.words)), list(
            accumulate((len(word) + 1 for word in self.words), initial=0)
        )


@dataclass(frozen=True)
class _Transition:
    """A state transition that consumes a ``run`` of fixed words, a variable region, or nothing (epsilon)."""

    source: int
    target: int
    run: tuple[bytes, ...] = ()
    name: str | None = None
    pattern: bytes | None = None


class _DirectionalMatcher:
    """Runs the automaton forwards (``direction`` 1) or backwards (-1) to ``accept_state``."""

    def __init__(
        self, edges: list[_Transition], direction: int, accept_state: int
    ) -> None:
        self._direction = direction
        self._goal = accept_state
        self._moves = [
            (*(edge.source, edge.target)[::direction], edge) for edge in edges
        ]
        self._moves.sort(key=lambda transition: direction * transition[0])
        flags = regex.REVERSE if direction < 0 else 0
        self._patterns = {
            edge: regex.compile(edge.pattern, flags)
            for edge in edges
            if edge.pattern is not None
        }

    def best(
        self, text: _TokenizedText, state: int, start: int, limit: int
    ) -> tuple[int, int, dict[str, str]] | None:
        """Return the end position, fixed-word count and captures of the best path from ``state`` at ``start``.

        Variable regions cannot extend past ``limit``. Returns None if no path reaches the accept state.
        """
        paths_by_state = {state: {start: (0, {})}}
        for source, target, edge in self._moves:
            for pos, (n_fixed, spans) in list(paths_by_state.get(source, {}).items()):
                n_fixed += len(edge.run)
                for next_pos in self._ends(text, edge, target, pos, limit):
                    paths = paths_by_state.setdefault(target, {})
                    if next_pos not in paths or paths[next_pos][0] < n_fixed:
                        paths[next_pos] = n_fixed, spans | (
                            {edge.name: sorted((pos, next_pos))} if edge.name else {}
                        )
        if not (accepted_paths := paths_by_state.get(self._goal)):
            return None
        end = max(
            accepted_paths, key=lambda pos: (accepted_paths[pos][0], -abs(pos - start))
        )
        n_fixed, spans = accepted_paths[end]
        return (
            end,
            n_fixed,
            {
                name: bytes(text.region(*bounds)).decode()
                for name, bounds in spans.items()
            },
        )

    def _ends(
        self, text: _TokenizedText, edge: _Transition, target: int, pos: int, limit: int
    ) -> Iterator[int]:
        """Yield the positions reachable through ``edge``, stopping once no longer region could match its pattern."""
        if edge.pattern is None:
            if text.has(
                edge.run, min(pos, next_pos := pos + self._direction * len(edge.run))
            ):
                yield next_pos
            return
        for next_pos in self._resumptions(text, target, pos, limit):
            region = text.region(*sorted((pos, next_pos)))
            pattern = self._patterns[edge]
            if pattern.fullmatch(region):
                yield next_pos
            elif not pattern.fullmatch(region, partial=True):
                return

    def _resumptions(
        self, text: _TokenizedText, state: int, pos: int, limit: int
    ) -> Iterable[int]:
        """Return positions from ``pos`` to ``limit`` where matching could resume after a region, nearest first."""
        runs = self._next_runs(state)
        search_range = range(pos, limit + self._direction, self._direction)
        if None in runs or not search_range:
            return search_range
        candidates = set()
        for run in runs:
            starts, shift = text.starts_of(run), len(run) * (self._direction < 0)
            low, high = sorted((pos - shift, limit - shift))
            candidates.update(
                start + shift
                for start in starts[
                    bisect_left(starts, low) : bisect_right(starts, high)
                ]
            )
        return sorted(candidates)[:: self._direction]

    def _next_runs(self, state: int) -> set[tuple[bytes, ...] | None]:
        """Return the fixed runs that can follow ``state``, plus None if a variable region or the accept state can."""
        runs = {None} if state == self._goal else set()
        for source, target, edge in self._moves:
            if source == state:
                runs |= (
                    {edge.run or None}
                    if edge.run or edge.pattern is not None
                    else self._next_runs(target)
                )
        return runs


class TemplateAutomaton:
    """A template compiled into an acyclic automaton, with states numbered from 0 in template order.

    Every match must contain the longest run of mandatory words, so that run serves as the anchor. Matching finds it,
    then runs the automaton backwards to the initial state and forwards to the final one, tracking all paths at once.
    """

    def __init__(self, markup: str) -> None:
        edges: list[_Transition] = []
        optional_stack: list[int] = []
        mandatory_edges: list[_Transition] = []
        state = 0
        for index, part in enumerate(_MARKUP_PATTERN.split(markup)):
            if index % 2 == 0:
                if run := tuple(normalize_text(part.encode()).split()):
                    edges.append(_Transition(state, state := state + 1, run))
                    mandatory_edges += [] if optional_stack else edges[-1:]
            elif part == "beginOptional":
                optional_stack.append(state)
            elif part == "endOptional" and optional_stack:
                if (start := optional_stack.pop()) < state:
                    edges.append(_Transition(start, state))
            elif variable := _VARIABLE_PATTERN.fullmatch(part):
                edges.append(
                    _Transition(
                        state,
                        state := state + 1,
                        (),
                        variable["name"],
                        variable["match"].encode(),
                    )
                )
            else:
                raise ValueError(f"unexpected markup <<{part}>>")
        if optional_stack or not mandatory_edges:
            raise ValueError(
                "a template must close its optional regions and have a mandatory word"
            )
        self._anchor = max(mandatory_edges, key=lambda edge: len(edge.run))
        self._backwards = _DirectionalMatcher(edges, -1, 0)
        self._forwards = _DirectionalMatcher(edges, 1, state)
        self.mandatory_words = {word for edge in mandatory_edges for word in edge.run}

    def matches(
        self, words: list[bytes]
    ) -> Iterator[tuple[int, int, int, dict[str, str]]]:
        """Yield the start, end, fixed-word count and captured variables of the best match at each matching anchor.

        The best match has the most fixed words, with ties going to the shortest. A variable region extends past an
        adjacent anchor only if nothing else matches, so multiple licenses in one text are matched separately.
        """
        text = _TokenizedText(words)
        state = self._anchor.source
        boundaries = [0, *text.starts_of(self._anchor.run), len(words)]

        def try_match(
            matcher: _DirectionalMatcher, pos: int, *limits: int
        ) -> tuple[int, int, dict[str, str]] | None:
            return next(
                filter(
                    None,
                    (
                        matcher.best(text, state, pos, limit)
                        for limit in dict.fromkeys(limits)
                    ),
                ),
                None,
            )

        for prev_pos, pos, next_pos in zip(boundaries, boundaries[1:], boundaries[2:]):
            if forward := try_match(self._forwards, pos, next_pos, len(words)):
                if backward := try_match(self._backwards, pos, prev_pos, 0):
                    yield backward[0], forward[0], backward[1] + forward[1], backward[
                        2
                    ] | forward[2]


def scan_licenses(
    docs: DataFrame, templates: Mapping[str, str] = LICENSE_TEMPLATES
) -> DataFrame:
    """Add license matches to ``docs``, using ``templates`` (a mapping of label to markup). Requires no shuffle.

    The new columns are ``n_words``, the sorted distinct ``labels``, ``matches`` and ``score``. Each match has a
    ``label``, word positions ``start`` and ``end`` (exclusive), the fixed-word count ``n_fixed``, and the captured
    variables as ``fields``. The score increases from 0 towards 1 with the fixed-word count of the best match.

    Null or empty text yields no words, no matches and a score of 0; ``doc_id`` is ignored. All rows, including
    duplicates, and other columns are preserved, but existing columns with the output names are overwritten. Texts
    are never truncated, and empty input produces empty output.
    """
    automata = {
        label: TemplateAutomaton(markup) for label, markup in sorted(templates.items())
    }

    def scan_text(text: bytes) -> tuple:
        words = normalize_text(text).split()
        distinct_words = set(words)
        matches = [
            (label, start, end, n_fixed, list(fields.items()))
            for label, automaton in automata.items()
            if automaton.mandatory_words <= distinct_words
            for start, end, n_fixed, fields in automaton.matches(words)
        ]
        score = 1 - 0.5 ** (
            max((n_fixed for *_, n_fixed, _ in matches), default=0)
            / _SCORE_HALF_LIFE_WORDS
        )
        return len(words), sorted({label for label, *_ in matches}), score, matches

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array([scan_text(text) for text in texts.to_pylist()], _SCAN_TYPE)

    return with_struct_fields(
        docs, F.arrow_udf(scan_batch, _SCAN_SCHEMA)(valid_utf8_text().cast("binary"))
    )
