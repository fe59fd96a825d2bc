"""Fragments for the reference SQL (DuckDB dialect) kept beside each job.

The fragments restate the formulas as SQL text so that a job's result can
be checked by an engine that shares no code with this library.
"""

from __future__ import annotations

from collections.abc import Sequence

from lattix.schema import FEATURES

VALID = "SELECT row_number() OVER () AS rid, * FROM room_frames WHERE target IN (0, 1)"
ALL_ROWS = "SELECT row_number() OVER () AS rid, * FROM room_frames"


def match(pattern: str, row: str, features: Sequence[str] = FEATURES) -> str:
    """A row matches a pattern: every pattern value is NULL or equal."""
    return " AND ".join(f"({pattern}.{f} IS NULL OR {pattern}.{f} = {row}.{f})" for f in features)


def loss(n: str, a: str, b: str) -> str:
    """Support-weighted divergence of rate a from estimate b (also the gain)."""
    return f"""(CASE WHEN {n} = 0 OR {a} = {b} THEN 0.0
       WHEN {a} = 0 THEN CASE WHEN {b} = 1 THEN {n} ELSE -{n} * log2(1 - {b}) END
       WHEN {a} = 1 THEN CASE WHEN {b} = 0 THEN {n} ELSE -{n} * log2({b}) END
       WHEN {b} = 0 THEN {n} * (9 * {a} + (1 - {a}) * log2(1 - {a}))
       WHEN {b} = 1 THEN {n} * ({a} * log2({a}) + 9 * (1 - {a}))
       ELSE {n} * ({a} * log2({a} / {b}) + (1 - {a}) * log2((1 - {a}) / (1 - {b}))) END)"""


def start_weight(a: str, b: str) -> str:
    return f"""(CASE WHEN {a} = {b} THEN 0.0 WHEN {a} = 0 OR {b} = 1 THEN -9.0
       WHEN {b} = 0 THEN 9.0 ELSE log2({a} / {b}) END)"""


def step(a: str, b: str) -> str:
    return f"""(CASE WHEN {a} = {b} THEN 0.0 WHEN {a} = 0 OR {b} = 1 THEN -9.0
       WHEN {a} = 1 OR {b} = 0 THEN 9.0 ELSE log2({a} / {b}) + log2((1 - {b}) / (1 - {a})) END)"""


def row_loss(p: str, q: str) -> str:
    return f"""(CASE WHEN {p} = {q} THEN 0.0
       WHEN {p} = 1 THEN CASE WHEN {q} = 0 THEN 9.0 ELSE -log2({q}) END
       ELSE CASE WHEN {q} = 1 THEN 9.0 ELSE -log2(1 - {q}) END END)"""


def constants(features: Sequence[str] = FEATURES, prefix: str = "") -> str:
    return "(" + " + ".join(f"CASE WHEN {prefix}{f} IS NULL THEN 0 ELSE 1 END" for f in features) + ")"


def selection_order(features: Sequence[str] = FEATURES) -> str:
    return ", ".join(
        ["round(gain, 6) DESC", f"{constants(features)}"] + [f"{f} ASC NULLS FIRST" for f in features]
    )


def cube(source: str, features: Sequence[str] = FEATURES) -> str:
    """Support and positives of every pattern matching a row of ``source``."""
    cols = ", ".join(features)
    no_null_constant = " OR ".join(f"(GROUPING({f}) = 0 AND {f} IS NULL)" for f in features)
    return f"""SELECT {cols}, count(*) AS support, sum(target) AS positives
FROM ({source}) src GROUP BY CUBE ({cols}) HAVING NOT ({no_null_constant})"""


def estimates(source: str = VALID, books: str = "pattern_books") -> str:
    """Per source row and book: summed weight s and estimate q."""
    return f"""SELECT v.rid, b.book_id, any_value(v.id) AS id, any_value(v.target) AS target,
       any_value(v.home_id) AS home_id, any_value(v.slot_start) AS slot_start,
       count(*) AS matched, sum(b.weight) AS s, 1.0 / (1.0 + pow(2.0, -sum(b.weight))) AS q
FROM ({source}) v JOIN {books} b ON {match('b', 'v')}
GROUP BY v.rid, b.book_id"""


ROOT_SAMPLE = f"""SELECT v.*, CAST(('0x' || substr(md5('0:' || CAST(v.id AS VARCHAR)), 1, 8))::BIGINT AS DOUBLE)
         / 4294967296.0 AS u, r.r AS q
FROM ({VALID}) v, (SELECT avg(target) AS r FROM room_frames WHERE target IN (0, 1)) r"""

SAMPLE = f"""SELECT *, abs(target - q) / (1 - u) AS key FROM ({ROOT_SAMPLE}) k ORDER BY key, id LIMIT 100"""
