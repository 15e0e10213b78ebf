"""Cleaning raw flows into finite numeric model input.

A raw row is *clean* when every feature converts to a finite double and the
label converts to 0 or 1.  Cleaning is one projection and one filter over
the scan: no shuffle, no deduplication (re-sent copies stay), and negative
or huge finite values stay.  Every step keeps pass-through key columns
(``flow_id``, ``dataset`` by default) in front of the features.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlane.functions.casts import converts_finite, is_finite, to_double, to_label
from flowlane.sources.catalog import KEYS, LABEL


def require_columns(df: DataFrame, columns: Sequence[str], what: str = "input") -> None:
    """Raise one ValueError naming every column of ``columns`` missing from ``df``.

    Names match exactly: case and spaces matter.
    """
    present = set(df.columns)
    missing = [c for c in columns if c is None or c not in present]
    if missing:
        names = [c if c is not None else "<unnamed>" for c in missing]
        raise ValueError(f"{what} lacks required columns: {', '.join(names)}")


def _dtype(df: DataFrame, name: str):
    return df.schema[name].dataType


def select_features(
    raw: DataFrame, features: Sequence[str], label: str = LABEL, keys: Sequence[str] = KEYS
) -> DataFrame:
    """Keys, then the features in the given order, then the label; raw values unchanged."""
    require_columns(raw, [*keys, *features, label])
    return raw.select(*keys, *features, label)


def feature_values(raw: DataFrame, features: Sequence[str]) -> list[Column]:
    """Each feature converted to double, under its own name."""
    return [to_double(F.col(f), _dtype(raw, f)).alias(f) for f in features]


def label_value(raw: DataFrame, label: str = LABEL) -> Column:
    return to_label(F.col(label), _dtype(raw, label)).alias(label)


def cast_features(
    raw: DataFrame, features: Sequence[str], label: str = LABEL, keys: Sequence[str] = KEYS
) -> DataFrame:
    """Every feature as double (unparsable -> NULL), the label left as raw text."""
    require_columns(raw, [*keys, *features, label])
    return raw.select(*keys, *feature_values(raw, features), F.col(label))


def cast_label(raw: DataFrame, label: str = LABEL, keys: Sequence[str] = KEYS) -> DataFrame:
    """Keys, the raw label text as ``raw_label`` and the converted TINYINT label."""
    require_columns(raw, [*keys, label])
    return raw.select(*keys, F.col(label).alias("raw_label"), label_value(raw, label))


def typed_flows(
    raw: DataFrame, features: Sequence[str], label: str = LABEL, keys: Sequence[str] = KEYS
) -> DataFrame:
    """Keys, converted features and converted label, nothing dropped."""
    require_columns(raw, [*keys, *features, label])
    return raw.select(*keys, *feature_values(raw, features), label_value(raw, label))


def filter_label_domain(raw: DataFrame, label: str = LABEL, keys: Sequence[str] = KEYS) -> DataFrame:
    """Rows whose converted label is 0 or 1: keys and the TINYINT label."""
    require_columns(raw, [*keys, label])
    return raw.select(*keys, label_value(raw, label)).where(F.col(label).isin(0, 1))


def drop_incomplete_rows(
    raw: DataFrame, features: Sequence[str], label: str = LABEL, keys: Sequence[str] = KEYS
) -> DataFrame:
    """Rows with no NULL among converted features and label (NaN and Inf count as present)."""
    typed = typed_flows(raw, features, label, keys)
    cond = F.lit(True)
    for c in [*features, label]:
        cond = cond & F.col(c).isNotNull()
    return typed.where(cond)


def drop_nonfinite_rows(
    raw: DataFrame, features: Sequence[str], label: str = LABEL, keys: Sequence[str] = KEYS
) -> DataFrame:
    """Rows whose converted features are all finite; the label is converted but not filtered."""
    typed = typed_flows(raw, features, label, keys)
    return typed.where(all_finite(features))


def all_finite(features: Sequence[str]) -> Column:
    cond = F.lit(True)
    for f in features:
        cond = cond & is_finite(F.col(f))
    return cond


def converts_to_finite(raw: DataFrame, features: Sequence[str]) -> Column:
    """Whether every feature of a raw row converts to a finite double."""
    cond = F.lit(True)
    for f in features:
        cond = cond & converts_finite(F.col(f), _dtype(raw, f))
    return cond


def raw_clean_condition(raw: DataFrame, features: Sequence[str], label: str = LABEL) -> Column:
    """The clean predicate stated on raw columns.

    Cleaning filters with this predicate before converting, so the filter
    does not repeat the projection's conversion expressions (a filter over
    many aliased conversions makes Catalyst's constraint inference grow
    exponentially once the table is joined).
    """
    return F.coalesce(to_label(F.col(label), _dtype(raw, label)).isin(0, 1), F.lit(False)) & converts_to_finite(raw, features)


def clean_flows(
    raw: DataFrame, features: Sequence[str], label: str = LABEL, keys: Sequence[str] = KEYS
) -> DataFrame:
    """The clean flow table: keys, features as finite doubles, TINYINT label in {0, 1}.

    One select and one where over the scan; running it on its own output
    changes nothing.
    """
    require_columns(raw, [*keys, *features, label])
    kept = raw.where(raw_clean_condition(raw, features, label))
    return kept.select(*keys, *feature_values(raw, features), label_value(raw, label))


def fits_float(raw: DataFrame, features: Sequence[str]) -> Column:
    """Whether no feature of a raw row becomes infinite as a 32-bit float; missing values fit."""
    cond = F.lit(True)
    for f in features:
        if not isinstance(_dtype(raw, f), T.IntegralType):
            cond = cond & F.coalesce(is_finite(to_double(F.col(f), _dtype(raw, f)).cast("float")), F.lit(True))
    return cond
