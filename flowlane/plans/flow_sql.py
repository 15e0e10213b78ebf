"""DuckDB expressions for the flow tables, used to state query results as SQL.

The SQL constants beside each job, which state its result, are built from these pieces.
They mirror the conversion rules of :mod:`flowlane.functions.casts`.
"""

from __future__ import annotations

from decimal import Decimal

from flowlane.sources.catalog import DEFAULT_FEATURES, LABEL

# Raw flow columns stored as text; the other features are numeric.
TEXT_COLUMNS = {"L7_PROTO", "Label", "Attack", "IPV4_SRC_ADDR", "IPV4_DST_ADDR", "dataset"}


def q(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def text_double(expr: str) -> str:
    t = f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"
    w = f"lower({t})"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN CAST({t} AS DOUBLE) "
        f"WHEN {w} IN ('nan', '+nan', '-nan') THEN CAST('NaN' AS DOUBLE) "
        f"WHEN {w} IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE) "
        f"WHEN {w} IN ('-inf', '-infinity') THEN CAST('-Infinity' AS DOUBLE) END)"
    )


def double_expr(col: str) -> str:
    return text_double(q(col)) if col in TEXT_COLUMNS else f"CAST({q(col)} AS DOUBLE)"


def label_expr(col: str = LABEL) -> str:
    v = text_double(q(col))
    return f"(CASE WHEN isfinite({v}) AND round({v}) BETWEEN -128 AND 127 THEN CAST(round({v}) AS TINYINT) END)"


def typed_select(features=DEFAULT_FEATURES, label: str = LABEL) -> str:
    cols = ", ".join(f"{double_expr(f)} AS {q(f)}" for f in features)
    return f"SELECT flow_id, dataset, {cols}, {label_expr(label)} AS {q(label)} FROM flow_records"


def clean_predicate(features=DEFAULT_FEATURES, label: str = LABEL) -> str:
    fin = " AND ".join(f"isfinite({q(f)})" for f in features)
    return f"COALESCE({fin} AND {q(label)} IN (0, 1), false)"


def clean_select(features=DEFAULT_FEATURES, label: str = LABEL) -> str:
    return f"SELECT * FROM ({typed_select(features, label)}) WHERE {clean_predicate(features, label)}"


def decimal_text(x: float) -> str:
    return str(Decimal(str(x)))
