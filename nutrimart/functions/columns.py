"""Column expressions shared by the operators: presence, finiteness, token parsing, text rules.

Everything here builds JVM-side expressions, except ``casefold_nfc``, an Arrow-batched pandas UDF
for the one rule Spark has no built-in for (Unicode NFC normalisation).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nutrimart.schema import DECIMAL_PATTERN, INFINITY_TOKENS, INTEGER_PATTERN, MISSING_TOKENS

FLOATING_TYPES = (T.FloatType, T.DoubleType)
INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def col(name: str) -> Column:
    """A column by its exact name, safe for names holding dots, hyphens or spaces."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, FLOATING_TYPES)


def is_integral(dtype: T.DataType) -> bool:
    return isinstance(dtype, INTEGRAL_TYPES)


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.NumericType)


def present(c: Column, dtype: T.DataType) -> Column:
    """True unless the value is missing: NULL, or NaN in a floating column."""
    if is_floating(dtype):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def finite(c: Column) -> Column:
    """True for a present floating value that is not infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def strip_cr(c: Column) -> Column:
    """Remove one trailing carriage return, the remnant of a CRLF line end."""
    return F.regexp_replace(c, r"\r\z", "")


def blank_missing(c: Column) -> Column:
    """NULL for the empty field and every missing-value token (case exact), else the text."""
    return F.when(c.isin(MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)


def is_decimal(c: Column) -> Column:
    return c.rlike(DECIMAL_PATTERN)


def is_integer_text(c: Column) -> Column:
    return c.rlike(INTEGER_PATTERN)


def is_infinity_text(c: Column) -> Column:
    return c.isin(INFINITY_TOKENS)


def parse_double(c: Column) -> Column:
    """A double from export text: decimal numbers and the infinity spellings; anything else NULL.

    The pattern guard matters: a bare cast would also accept texts such as ``1d`` or `` 2``.
    """
    return (
        F.when(is_decimal(c), c.try_cast("double"))
        .when(is_infinity_text(c), F.lit(float("inf")))
        .otherwise(F.lit(None).cast("double"))
    )


def parse_bigint(c: Column) -> Column:
    """A bigint from export text: whole numbers directly, decimal texts through double; else NULL."""
    return (
        F.when(is_integer_text(c), c.try_cast("bigint"))
        .when(is_decimal(c), c.try_cast("double").try_cast("bigint"))
        .otherwise(F.lit(None).cast("bigint"))
    )


def split_fields(line: Column, sep: str = "\t") -> Column:
    """Split a delimited line into fields; a double-quoted field may hold the separator.

    Quotes are kept here and removed by ``unquote``. A line of n separators gives n + 1 fields.
    """
    s = "\\t" if sep == "\t" else "\\" + sep
    # Possessive repetition keeps the matcher from recursing once per character of a quoted field.
    pattern = f'(?:^|(?<={s}))("[^"]*+(?:""[^"]*+)*+"(?={s}|$)|[^{s}]*)'
    return F.regexp_extract_all(line, F.lit(pattern), 1)


def unquote(field: Column) -> Column:
    """Remove the enclosing double quotes of a quoted field and undouble the inner quotes."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(field)


@F.pandas_udf(T.StringType())
def casefold_nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC normalisation followed by full lower-casing, Arrow-batched."""
    return s.str.normalize("NFC").str.lower()


def unpivot(df: DataFrame, ids: list[str], columns: list[str], name: str, value: str) -> DataFrame:
    """Long form of ``columns``: one row per (row, column) with the column's name and value."""
    return df.unpivot([col(i) for i in ids], [col(c).alias(c) for c in columns], name, value)
