"""Compile a regular expression into a boolean trigram query that every matching text satisfies.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). Trigrams are three bytes
of UTF-8 with A-Z lower-cased, so one index serves both case-sensitive and case-insensitive
patterns.
"""

import re
from collections.abc import Iterable
from re import _parser as syntax
from typing import NamedTuple

_MAX_CLASS_SIZE, _MAX_STRINGS = 10, 32


class Query(NamedTuple):
    """A boolean query over trigrams and subqueries: AND if ``needs_all`` is set, otherwise OR."""

    needs_all: bool
    terms: frozenset["Query | int"]

    def trigrams(self) -> set[int]:
        """Return all trigrams referenced by the query and its subqueries."""
        trigram_sets = (
            term.trigrams() if isinstance(term, Query) else {term}
            for term in self.terms
        )
        return set().union(*trigram_sets)


MATCH_ALL = Query(True, frozenset())

# Analysis result for a subpattern: the exact set of strings it matches, or a query as a fallback.
_MatchInfo = set[bytes] | Query


def build_trigram_query(pattern: str) -> Query:
    """Build a query that all matching texts satisfy, or ``MATCH_ALL`` if no trigram is required."""
    return _as_query(_analyze_sequence(syntax.parse(pattern, re.ASCII)))


def _all_of(queries: Iterable[Query]) -> Query:
    return Query(
        True, frozenset().union(*(q.terms if q.needs_all else {q} for q in queries))
    )


def _any_of(queries: Iterable[Query]) -> Query:
    alternatives = frozenset(queries)
    if MATCH_ALL in alternatives:
        return MATCH_ALL
    return (
        next(iter(alternatives))
        if len(alternatives) == 1
        else Query(False, alternatives)
    )


def _as_query(known: _MatchInfo) -> Query:
    if isinstance(known, Query):
        return known
    return _any_of(
        Query(
            True,
            frozenset(
                int.from_bytes(string[i : i + 3]) for i in range(len(string) - 2)
            ),
        )
        for string in known
    )


def _analyze_sequence(nodes: Iterable[tuple]) -> _MatchInfo:
    return _analyze_concatenation(
        _analyze_node(opcode, value) for opcode, value in nodes
    )


def _analyze_concatenation(parts: Iterable[_MatchInfo]) -> _MatchInfo:
    conjuncts, strings = [], {b""}
    for part in parts:
        if isinstance(part, Query):
            conjuncts, strings = [*conjuncts, strings, part], {b""}
        elif len(strings) * len(part) > _MAX_STRINGS:
            conjuncts, strings = [*conjuncts, strings], part
        else:
            strings = {prefix + suffix for prefix in strings for suffix in part}
    return _all_of(map(_as_query, [*conjuncts, strings])) if conjuncts else strings


def _analyze_node(opcode: int, value: object) -> _MatchInfo:
    match opcode, value:
        case syntax.LITERAL, code:
            return {chr(code).encode(errors="surrogatepass").lower()}
        case syntax.RANGE, (low, high) if high - low < _MAX_CLASS_SIZE:
            return _analyze_alternation(
                [_analyze_node(syntax.LITERAL, code) for code in range(low, high + 1)]
            )
        case syntax.IN, members:
            strings = _analyze_alternation(
                [_analyze_node(*member) for member in members]
            )
            return strings if len(strings) <= _MAX_CLASS_SIZE else MATCH_ALL
        case syntax.BRANCH, (_, branches):
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in branches]
            )
        case syntax.SUBPATTERN, (_, added_flags, _, subpattern) if (
            not added_flags & re.UNICODE
        ):
            return _analyze_sequence(subpattern)
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT, (
            low,
            high,
            subpattern,
        ):
            match_info = _analyze_sequence(subpattern)
            if (low, high) == (0, 1):
                return _analyze_alternation([match_info, {b""}])
            return _analyze_concatenation(
                [match_info] * min(low, 3) + [MATCH_ALL] * (high > min(low, 3))
            )
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT, _:
            return {b""}
    return MATCH_ALL


def _analyze_alternation(alternatives: list[_MatchInfo]) -> _MatchInfo:
    if any(isinstance(alternative, Query) for alternative in alternatives):
        return _any_of(map(_as_query, alternatives))
    return set().union(*alternatives)
