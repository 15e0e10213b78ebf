"""Safe conversion of raw flow values to numbers.

Raw exports carry numbers as integers, doubles or text.  Conversion never
fails: text that is not a number becomes NULL.  Text is trimmed of
surrounding white space first.  ``NaN`` (any case, optional sign) gives the
special double value; plain decimal and scientific notation give the nearest
double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Decimal or scientific notation, after trimming.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# White space characters trimmed from both ends before parsing.
EDGE_SPACE_CHARS = " \t\n\r\f\u000b"

NAN_WORDS = ["nan", "+nan", "-nan"]

TINYINT_MIN = -128
TINYINT_MAX = 127


def trimmed(col: Column) -> Column:
    """Text without leading or trailing white space (a character trim, no regex)."""
    return F.btrim(col, F.lit(EDGE_SPACE_CHARS))


def text_to_double(col: Column) -> Column:
    """Parse text as a double; unparsable text and the empty string give NULL."""
    text = trimmed(col)
    word = F.lower(text)
    return (
        F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
        .when(word.isin(NAN_WORDS), F.lit(float("nan")))
    )


def to_double(col: Column, dtype: T.DataType) -> Column:
    """Convert a column of any raw type to double without ever failing."""
    if isinstance(dtype, T.DoubleType):
        return col
    if isinstance(dtype, (T.StringType, T.VarcharType, T.CharType)):
        return text_to_double(col)
    if isinstance(dtype, (T.NumericType, T.BooleanType)):
        return col.cast("double")
    return col.try_cast("string").try_cast("double")


def is_finite(col: Column) -> Column:
    """True for finite numbers; false for NaN and +-Infinity; NULL for NULL.

    NaN sorts above every number in Spark, so ``abs(x) < inf`` rejects it.
    """
    return F.abs(col) < F.lit(float("inf"))


def converts_finite(col: Column, dtype: T.DataType) -> Column:
    """True when the raw value converts to a finite double (NULL counts as false).

    Stated on the raw column so a filter need not repeat the conversion:
    integers are finite whenever present, doubles are tested directly and
    only text is parsed.
    """
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType, T.BooleanType)):
        return col.isNotNull()
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.coalesce(is_finite(col), F.lit(False))
    return F.coalesce(is_finite(to_double(col, dtype)), F.lit(False))


def to_label(col: Column, dtype: T.DataType) -> Column:
    """Convert a raw label to TINYINT.

    The value is read as a number and rounded to the nearest integer with
    halves away from zero ('1.0' -> 1, '0.4' -> 0, '0.5' -> 1).  NULL when the
    raw value is NULL, empty, not a number, not finite, or rounds outside
    -128..127 (the checked cast gives NULL there).  Other values (2, -1) are
    kept; filtering is a separate step.  The raw value is parsed once.
    """
    return F.round(to_double(col, dtype), 0).try_cast("tinyint")
