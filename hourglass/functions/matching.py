"""Search predicates as Spark ``Column`` expressions.

Each function returns a boolean ``Column`` over an index row, so a search is an
ordinary ``where`` that Catalyst can combine with hour pruning and column
pruning.  A predicate is never null: a missing or null field is a non-match.

Text predicates read the analyzed token array of a field (``tokens`` for the
``text`` field, ``<field>_tokens`` for any other analyzed field).  Query terms
are compared exactly with the lowercased tokens and are not analyzed
themselves, so ``Coconut`` finds nothing.

Positional predicates put cheap ``array_contains`` guards in front of the
array lambdas, which run only on rows that can match.
"""

from __future__ import annotations

import itertools
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

KEYWORD_ARRAY_FIELDS = {"hashtags"}


def tokens_column(field: str = "text") -> str:
    """Name of the token array column that holds an analyzed field."""
    return "tokens" if field == "text" else f"{field}_tokens"


def column_ref(name: str) -> Column:
    """``F.col(name)``, reused within one Spark context.

    Columns are immutable and building one costs a round trip to the JVM,
    which adds up over the thousands of predicates of a request log.
    """
    from pyspark import SparkContext

    sc = SparkContext._active_spark_context
    refs = getattr(sc, "_hourglass_column_refs", None)
    if refs is None:
        refs = {}
        sc._hourglass_column_refs = refs
    ref = refs.get(name)
    if ref is None:
        ref = refs[name] = F.col(name)
    return ref


def _toks(field: str) -> Column:
    return column_ref(tokens_column(field))


# Predicates with array lambdas are written as Spark SQL text and parsed by
# Spark in one call: building the same lambdas through the Python Column API
# costs several JVM round trips each, which dominates compiling large request
# logs.  Literals are escaped for Spark SQL string syntax.


def sql_str(value: str) -> str:
    """A Spark SQL string literal holding ``value`` exactly."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_toks(field: str) -> str:
    return "`" + tokens_column(field).replace("`", "``") + "`"


def _sql_in(var: str, values: Sequence[str]) -> str:
    vals = list(dict.fromkeys(values))
    if len(vals) == 1:
        return f"{var} = {sql_str(vals[0])}"
    return f"{var} IN (" + ", ".join(sql_str(v) for v in vals) + ")"


def _sql_positions(toks: str, var: str, values: Sequence[str]) -> str:
    """SQL for the ascending positions whose token is one of ``values``."""
    return (
        f"filter(transform({toks}, ({var}, {var}_i) -> CASE WHEN {_sql_in(var, values)} THEN {var}_i END),"
        f" {var}_p -> {var}_p IS NOT NULL)"
    )


def _sql_pred(sql: str) -> Column:
    return F.coalesce(F.expr(sql), F.lit(False))


def _lit_array(values: Iterable[str]) -> Column:
    vals = list(values)
    if not vals:
        return F.array().cast("array<string>")
    return F.array(*[F.lit(v) for v in vals])


def _never_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


# ---- whole-index predicates --------------------------------------------------


def match_all() -> Column:
    """Every record, whatever its fields hold."""
    return F.lit(True)


def match_none() -> Column:
    """No record."""
    return F.lit(False)


def custom(predicate: Column) -> Column:
    """A caller-written predicate; null counts as false."""
    return _never_null(predicate)


# ---- single-term predicates -------------------------------------------------


def term(value: str, field: str = "text") -> Column:
    """The field's tokens hold ``value`` exactly."""
    return _never_null(F.array_contains(_toks(field), F.lit(value)))


def keyword(field: str, value: str) -> Column:
    """A keyword field equals ``value`` exactly; for list fields, an element does."""
    if field in KEYWORD_ARRAY_FIELDS:
        return _never_null(F.array_contains(column_ref(field), F.lit(value)))
    return column_ref(field) == F.lit(value)  # null for null: a filter drops it, and readers can apply it


def term_set(values: Iterable[str], field: str = "text") -> Column:
    """The tokens hold at least one of ``values``; an empty set matches nothing."""
    vals = list(dict.fromkeys(values))
    if not vals:
        return match_none()
    if len(vals) == 1:
        return term(vals[0], field)
    return _never_null(F.arrays_overlap(_toks(field), _lit_array(vals)))


def prefix(value: str, field: str = "text") -> Column:
    """Some token starts with ``value``."""
    return _sql_pred(f"exists({_sql_toks(field)}, t -> startswith(t, {sql_str(value)}))")


def wildcard_to_regex(pattern: str) -> str:
    """Regex for a wildcard pattern: ``*`` any run, ``?`` one character, ``\\`` escapes."""
    out = []
    i = 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "\\" and i + 1 < len(pattern):
            out.append(re.escape(pattern[i + 1]))
            i += 2
            continue
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        else:
            out.append(re.escape(ch))
        i += 1
    return "(?s)^" + "".join(out) + "$"


def wildcard(pattern: str, field: str = "text") -> Column:
    """Some whole token fits a ``*``/``?`` wildcard pattern."""
    rx = wildcard_to_regex(pattern)
    return _sql_pred(f"exists({_sql_toks(field)}, t -> t RLIKE {sql_str(rx)})")


def regexp(expression: str, field: str = "text") -> Column:
    """Some whole token fits a regular expression."""
    rx = f"^(?:{expression})$"
    return _sql_pred(f"exists({_sql_toks(field)}, t -> t RLIKE {sql_str(rx)})")


def fuzzy(value: str, max_edits: int = 2, prefix_length: int = 0, field: str = "text") -> Column:
    """Some token shares ``value``'s first ``prefix_length`` characters and lies
    within ``max_edits`` insertions, deletions or substitutions of it.

    A swap of neighbours counts as two edits here; see
    :func:`hourglass.operators.vocabulary.fuzzy_terms` for the swap-aware form.
    """
    if not 0 <= max_edits <= 2:
        raise ValueError("max_edits must be 0, 1 or 2")
    if max_edits == 0:
        return term(value, field)
    q, head = sql_str(value), sql_str(value[:prefix_length])
    return _sql_pred(
        f"exists({_sql_toks(field)}, t -> abs(char_length(t) - {len(value)}) <= {max_edits}"
        f" AND startswith(t, {head}) AND levenshtein(t, {q}, {max_edits}) >= 0)"
    )


def term_range(
    lo: str | None,
    hi: str | None,
    include_lo: bool = True,
    include_hi: bool = False,
    field: str = "text",
) -> Column:
    """Some token lies between ``lo`` and ``hi`` in code point order.

    Either end may be ``None`` (unbounded); each may be open or closed.
    """

    if lo is not None and hi is not None and (lo > hi or (lo == hi and not (include_lo and include_hi))):
        return match_none()
    conds = ["true"]
    if lo is not None:
        conds.append(f"t {'>=' if include_lo else '>'} {sql_str(lo)}")
    if hi is not None:
        conds.append(f"t {'<=' if include_hi else '<'} {sql_str(hi)}")
    return _sql_pred(f"exists({_sql_toks(field)}, t -> {' AND '.join(conds)})")


# ---- non-text fields ---------------------------------------------------------


def numeric_range(field: str, lo: int, hi: int) -> Column:
    """A numeric field lies in the closed range [lo, hi]."""
    if lo > hi:
        return match_none()
    return column_ref(field).between(F.lit(lo), F.lit(hi))


def numeric_set(field: str, values: Iterable[int]) -> Column:
    """A numeric field equals one of ``values``."""
    vals = list(dict.fromkeys(values))
    if not vals:
        return match_none()
    return column_ref(field).isin(*vals)


def exists(field: str) -> Column:
    """The field has a value; a list field must hold at least one element."""
    c = column_ref(field)
    if field in KEYWORD_ARRAY_FIELDS:
        return _never_null(c.isNotNull() & (F.size(c) > 0))
    return c.isNotNull()


# ---- positional predicates ----------------------------------------------------


def phrase(terms: Sequence[str], field: str = "text") -> Column:
    """The terms occur at consecutive positions, in order."""
    return multi_phrase([[t] for t in terms], field)


def multi_phrase(term_sets: Sequence[Sequence[str]], field: str = "text") -> Column:
    """A phrase whose i-th position accepts any term of the i-th set."""
    sets = [list(dict.fromkeys(s)) for s in term_sets]
    if not sets or any(not s for s in sets):
        return match_none()
    toks = _toks(field)
    guard = F.arrays_overlap(toks, _lit_array(sets[0]))
    for s in sets[1:]:
        guard = guard & F.arrays_overlap(toks, _lit_array(s))
    if len(sets) == 1:
        return _never_null(guard)
    t = _sql_toks(field)
    fits = " AND ".join(_sql_in(f"get({t}, p + {i})", s) for i, s in enumerate(sets[1:], start=1))
    starts = f"transform({t}, (x, i) -> CASE WHEN {_sql_in('x', sets[0])} THEN i END)"
    return _never_null(guard & F.coalesce(F.expr(f"exists({starts}, p -> p IS NOT NULL AND {fits})"), F.lit(False)))


def phrase_slop(terms: Sequence[str], slop: int, field: str = "text") -> Column:
    """Phrase terms at distinct positions p_i with max(p_i - i) - min(p_i - i) <= slop.

    Reordering costs slop: swapping two neighbouring terms needs slop 2.
    Repeated terms must take distinct positions; for each group of equal terms
    positions are assigned greedily, which is exact because the allowed windows
    of a group have equal width and increasing starts.  Every anchor a = p - i
    of some term occurrence is tried as the smallest shifted position.
    """
    terms = list(terms)
    if not terms:
        return match_none()
    if slop < 0:
        raise ValueError("slop must be >= 0")
    if slop == 0:
        return phrase(terms, field)
    toks = _toks(field)
    guard = F.lit(True)
    for t in dict.fromkeys(terms):
        guard = guard & F.array_contains(toks, F.lit(t))
    groups: dict[str, list[int]] = {}
    for i, t in enumerate(terms):
        groups.setdefault(t, []).append(i)
    tok = _sql_toks(field)
    pos = {t: _sql_positions(tok, f"x{n}", [t]) for n, t in enumerate(groups)}
    anchors = "concat(" + ", ".join(
        f"transform({pos[t]}, q{i} -> q{i} - {i})" for i, t in enumerate(terms)
    ) + ")"
    conds = []
    for n, (t, idx) in enumerate(groups.items()):
        if len(idx) == 1:
            i = idx[0]
            conds.append(f"exists({pos[t]}, p{n} -> p{n} - {i} >= a AND p{n} - {i} <= a + {slop})")
        else:
            nxt = f"array_min(filter({pos[t]}, p{n} -> p{n} >= greatest(a + j{n}, acc{n}.prev + 1)))"
            step = (
                f"(acc{n}, j{n}) -> named_struct('prev', {nxt},"
                f" 'ok', acc{n}.ok AND {nxt} <= a + j{n} + {slop})"
            )
            idx_arr = "array(" + ", ".join(str(j) for j in idx) + ")"
            conds.append(
                f"coalesce(aggregate({idx_arr}, named_struct('prev', -1, 'ok', true), {step}).ok, false)"
            )
    sql = f"exists({anchors}, a -> {' AND '.join(conds)})"
    return _never_null(guard & F.coalesce(F.expr(sql), F.lit(False)))


def span_near(
    slots: Sequence[Sequence[str]],
    gap: int,
    in_order: bool = True,
    exclude: str | None = None,
    field: str = "text",
) -> Column:
    """Distinct positions p_1..p_k, p_i holding a term of slot i, with
    ``(max p - min p + 1) - k <= gap``; in order when ``in_order``; and, when
    ``exclude`` is given, no position from min p to max p holding it.

    In order, taking each next position as early as possible after a fixed first one
    gives the smallest span, so checking that span alone is exact.  Without an order, the
    tokens from each possible first position on are looked at as a window, cut before
    an excluded term: it holds a position for every slot exactly when any slots together
    find as many tokens as they are (Hall's theorem).  Slots that share no term with others
    only need enough of their own, so usually there is one count for each slot.
    """
    sets = [list(dict.fromkeys(s)) for s in slots]
    if not sets or any(not s for s in sets):
        return match_none()
    if gap < 0:
        raise ValueError("gap must be >= 0")
    toks = _toks(field)
    k = len(sets)
    guard = F.arrays_overlap(toks, _lit_array(sets[0]))
    for s in sets[1:]:
        guard = guard & F.arrays_overlap(toks, _lit_array(s))
    tok = _sql_toks(field)
    if not in_order:
        cut = "w"
        if exclude is not None:
            x = f"array_position(w, {sql_str(exclude)})"
            cut = f"CASE WHEN {x} > 0 THEN slice(w, 1, CAST({x} AS INT) - 1) ELSE w END"
        enough = " AND ".join(f"size(filter(v, t -> {_sql_in('t', union)})) >= {n}" for union, n in _needed(sets))
        starts = _sql_positions(tok, "x", [t for s in sets for t in s])
        windows = f"transform(transform({starts}, m -> slice({tok}, m + 1, {k + gap})), w -> {cut})"
        return _never_null(guard & F.coalesce(F.expr(f"exists({windows}, v -> {enough})"), F.lit(False)))
    P = [_sql_positions(tok, f"x{n}", s) for n, s in enumerate(sets)]
    end = "m"
    if k > 1:
        end = f"aggregate(array({', '.join(P[1:])}), m, (prev, pj) -> array_min(filter(pj, p -> p > prev)))"
    cond = f"e IS NOT NULL AND (e - m + 1 - {k}) <= {gap}"
    if exclude is not None:
        cond += f" AND NOT exists({_sql_positions(tok, 'xx', [exclude])}, q -> q >= m AND q <= e)"
    # ``e`` is bound through a one-element array so the greedy end is computed once.
    return _never_null(guard & F.coalesce(F.expr(f"exists({P[0]}, m -> exists(array({end}), e -> {cond}))"), F.lit(False)))


def _needed(sets: Sequence[Sequence[str]]) -> Iterator[tuple[list[str], int]]:
    """For every group of slots that overlap: the terms of any of them together, and how many tokens they need."""
    slots = Counter(frozenset(s) for s in sets)
    groups: list[list[frozenset]] = []
    for own in slots:
        near = [g for g in groups if any(own & s for s in g)]
        groups = [g for g in groups if g not in near] + [[own, *itertools.chain(*near)]]
    for group in groups:
        for n in range(1, len(group) + 1):
            for some in itertools.combinations(group, n):
                yield sorted(frozenset().union(*some)), sum(slots[s] for s in some)


def span_first(
    values: Iterable[str],
    n: int | None = None,
    start: int | None = None,
    end: int | None = None,
    field: str = "text",
) -> Column:
    """A term of ``values`` at a position below ``n``, or in [start, end)."""
    vals = list(dict.fromkeys(values))
    if not vals:
        return match_none()
    if n is not None:
        lo, hi = 0, n
    elif start is not None and end is not None:
        lo, hi = start, end
    else:
        raise ValueError("give n, or start and end")
    lo = max(lo, 0)
    if hi <= lo:
        return match_none()
    window = F.slice(_toks(field), lo + 1, hi - lo)
    return _never_null(F.arrays_overlap(window, _lit_array(vals)))


# ---- boolean combination ----------------------------------------------------------


def boolean(
    must: Sequence[Column] = (),
    filter: Sequence[Column] = (),
    should: Sequence[Column] = (),
    must_not: Sequence[Column] = (),
    min_should: int | None = None,
) -> Column:
    """Nested boolean query.

    Every ``must`` and ``filter`` clause matches and no ``must_not`` clause
    does.  When ``must`` and ``filter`` are both empty, at least one ``should``
    clause (or ``min_should`` of them) must match; otherwise ``should`` clauses
    are optional unless ``min_should`` is given.  ``must_not`` alone matches
    nothing.
    """
    required = [*must, *filter]
    optional = list(should)
    if not required and not optional:
        return match_none()
    cond = F.lit(True)
    for c in required:
        cond = cond & c
    if optional:
        if min_should is not None and min_should > 0:
            hits = sum((F.when(c, 1).otherwise(0) for c in optional), F.lit(0))
            cond = cond & (hits >= F.lit(min_should))
        elif not required:
            any_should = optional[0]
            for c in optional[1:]:
                any_should = any_should | c
            cond = cond & any_should
    elif min_should is not None and min_should > 0:
        return match_none()
    for c in must_not:
        cond = cond & ~_never_null(c)
    return cond


def min_should_match(clauses: Sequence[Column], m: int) -> Column:
    """At least ``m`` of ``clauses`` match; a clause listed twice counts twice."""
    if m > len(clauses):
        return match_none()
    return boolean(should=clauses, min_should=max(m, 1))
