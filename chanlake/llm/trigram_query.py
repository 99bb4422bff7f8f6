"""Boolean trigram queries: what a text must contain for a pattern to match.

A query is ``ANY`` (nothing is certain), a trigram, or a tuple ``("and", ...)``
or ``("or", ...)`` of queries. Letters are folded to lower case.
"""

from __future__ import annotations

import re
from re import _constants as kinds
from re import _parser as patterns

ANY = "any"
MOST_STRINGS = 64  # alternatives followed exactly before a query is made of them


def _join(kind: str, parts) -> tuple | str:
    """Combine queries, without repeats and without parts that say nothing."""
    parts = list(dict.fromkeys(parts))
    if kind == "or" and (ANY in parts or not parts):
        return ANY
    parts = [p for p in parts if p != ANY]
    if kind == "or":
        # A way that asks for more than another one adds nothing.
        parts = [p for p in parts if not any(o != p and _asks_more(p, o) for o in parts)]
    if not parts:
        return ANY
    return parts[0] if len(parts) == 1 else (kind, *parts)


def _asks_more(query: tuple | str, other: tuple | str) -> bool:
    """Whether ``query`` is a conjunction of trigrams that includes all of ``other``'s."""
    if "or" in (query[0], other[0]):
        return False
    return set(query[1:] if isinstance(query, tuple) else [query]) >= set(
        other[1:] if isinstance(other, tuple) else [other]
    )


def _of_strings(strings: set[str]) -> tuple | str:
    """Query for a text that holds one of the strings."""
    return _join("or", (_join("and", (s[i : i + 3] for i in range(len(s) - 2))) for s in sorted(strings)))


def _analyse(tree) -> tuple[set[str] | None, tuple | str]:
    """The exact strings that a pattern matches if they are few, and a query it implies."""
    sure, run = [], {""}
    exact = True
    for kind, value in tree:
        strings, query = None, ANY
        if kind is kinds.LITERAL:
            strings = {chr(value).lower()}
        elif kind is kinds.IN and all(k is kinds.LITERAL for k, _ in value):
            strings = {chr(c).lower() for _, c in value}
        elif kind is kinds.SUBPATTERN:
            strings, query = _analyse(value[3])
        elif kind is kinds.BRANCH:
            ways = [_analyse(way) for way in value[1]]
            strings = None if any(s is None for s, _ in ways) else set().union(*(s for s, _ in ways))
            query = _join("or", (q if s is None else _of_strings(s) for s, q in ways))
        elif kind in (kinds.MAX_REPEAT, kinds.MIN_REPEAT):
            least, most, inner = value
            found, query = _analyse(inner)
            if (least, most) == (0, 1) and found is not None:
                strings = found | {""}
            query = query if least else ANY
        if strings is not None and len(strings) * len(run) <= MOST_STRINGS:
            run = {a + b for a in run for b in strings}
        else:
            sure += [_of_strings(run), query if strings is None else _of_strings(strings)]
            run, exact = {""}, False
    return (run, _of_strings(run)) if exact else (None, _join("and", [*sure, _of_strings(run)]))


def trigram_query(pattern: str, flags: int = 0) -> tuple | str:
    """The query that every text matching ``pattern`` satisfies."""
    return _analyse(patterns.parse(pattern, flags & ~re.DEBUG))[1]


def trigrams(query: tuple | str) -> set[str]:
    """The trigrams that a query mentions."""
    if isinstance(query, tuple):
        return set().union(*map(trigrams, query[1:]))
    return set() if query == ANY else {query}
