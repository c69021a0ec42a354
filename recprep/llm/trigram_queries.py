"""Derive the trigrams that a text must contain to match a regular expression.

Based on Cox, "Regular expression matching with a trigram index", 2012. Trigrams are lowercase
ASCII, so one index serves both case-sensitive and case-insensitive patterns. Unsupported
constructs are treated as arbitrary text, which can only widen the query.
"""

import re
import warnings
from collections.abc import Iterable
from dataclasses import dataclass
from re import _constants as syntax
from re import _parser

# Maximum number of alternatives to expand into literal strings.
_MAX_EXPANSIONS = 12
_MAX_REPEATS = 3

# Syntax that Python accepts but interprets differently from Java, which runs the patterns: some
# escapes, Unicode and comment modes, and nested character classes.
_INCOMPATIBLE_SYNTAX_RE = re.compile(
    r"\\[v0N]|\(\?[a-z]*[ux]|&&|(?<!\\)\[\^?\]?(?:\\.|[^\]\\])*\["
)


@dataclass(frozen=True)
class AllOf:
    terms: frozenset["Query"]


@dataclass(frozen=True)
class AnyOf:
    terms: frozenset["Query"]


Query = str | AllOf | AnyOf
MATCH_ALL = AllOf(frozenset())


def all_of(queries: Iterable[Query]) -> Query:
    terms = frozenset().union(
        *(q.terms if isinstance(q, AllOf) else [q] for q in queries)
    )
    return next(iter(terms)) if len(terms) == 1 else AllOf(terms)


def any_of(queries: Iterable[Query]) -> Query:
    terms = frozenset().union(
        *(q.terms if isinstance(q, AnyOf) else [q] for q in queries)
    )
    if MATCH_ALL in terms:
        return MATCH_ALL
    return next(iter(terms)) if len(terms) == 1 else AnyOf(terms)


def collect_trigrams(query: Query) -> set[str]:
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(collect_trigrams, query.terms))
    )


def build_trigram_query(pattern: str) -> Query:
    """Build a query that every matching text satisfies; ``MATCH_ALL`` if no trigram is required."""
    if _INCOMPATIBLE_SYNTAX_RE.search(pattern):
        return MATCH_ALL
    try:
        with warnings.catch_warnings(action="error"):
            parsed = _parser.parse(pattern)
    except (re.error, Warning):
        return MATCH_ALL
    return _as_query(_analyze_sequence(parsed))


# Analysis result for a subpattern: the set of all strings it matches, or else a trigram query.
_MatchInfo = set[str] | Query


def _as_query(known: _MatchInfo) -> Query:
    if not isinstance(known, set):
        return known
    return any_of(
        all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in known
    )


def _analyze_sequence(nodes: Iterable[tuple]) -> _MatchInfo:
    return _concat_parts(_analyze_node(*node) for node in nodes)


def _concat_parts(parts: Iterable[_MatchInfo]) -> _MatchInfo:
    """Expand consecutive parts up to the size limit, then convert the strings to required terms."""
    required, expansions = [], {""}
    for part in parts:
        if not isinstance(part, set):
            required += [_as_query(expansions), part]
            expansions = {""}
            continue
        if len(expansions) * len(part) > _MAX_EXPANSIONS:
            required.append(_as_query(expansions))
            suffixes = {text[-2:] for text in expansions}
            expansions = (
                suffixes if len(suffixes) * len(part) <= _MAX_EXPANSIONS else {""}
            )
        expansions = {head + tail for head in expansions for tail in part}
    return all_of([*required, _as_query(expansions)]) if required else expansions


def _union_alternatives(alternatives: list[_MatchInfo]) -> _MatchInfo:
    if all(isinstance(alternative, set) for alternative in alternatives):
        expansions = set().union(*alternatives)
        if len(expansions) <= _MAX_EXPANSIONS:
            return expansions
    return any_of(map(_as_query, alternatives))


def _analyze_node(opcode, value) -> _MatchInfo:
    match opcode:
        case syntax.LITERAL if value < 0x80:
            return {chr(value).lower()}
        case syntax.RANGE if value[1] < 0x80:
            return _union_alternatives(
                [{chr(code).lower()} for code in range(value[0], value[1] + 1)]
            )
        case syntax.IN:
            return _union_alternatives([_analyze_node(*member) for member in value])
        case syntax.BRANCH:
            return _union_alternatives(
                [_analyze_sequence(branch) for branch in value[1]]
            )
        case syntax.SUBPATTERN:
            return _analyze_sequence(value[-1])
        case syntax.ATOMIC_GROUP:
            return _analyze_sequence(value)
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {""}
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_count, max_count, body = value
            if (min_count, max_count) == (0, 1):
                return _union_alternatives([{""}, _analyze_sequence(body)])
            copies = [_analyze_sequence(body)] * min(min_count, _MAX_REPEATS)
            return _concat_parts(
                copies if len(copies) == max_count else [*copies, MATCH_ALL]
            )
    return MATCH_ALL
