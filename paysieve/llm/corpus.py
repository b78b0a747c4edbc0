"""Column expressions and joins shared by the text operators. All of them run in the JVM."""

from __future__ import annotations

import string
from collections.abc import Callable, Mapping
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Word delimiters: space, and the ASCII range from tab to carriage return.
WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def valid_utf8_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text"), F.lit("")))


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def fingerprint(text: Column) -> Column:
    """Return a 128-bit hash of ``text``, wide enough that collisions are unlikely even among trillions of texts."""
    return F.unhex(F.md5(text))


def row_key() -> Column:
    """Return a non-null key hashed from ``doc_id`` and ``text``. Duplicate texts with different ids get different keys."""
    return fingerprint(
        F.concat(
            F.coalesce(F.col("doc_id").cast("string"), F.lit("")),
            F.lit(":"),
            valid_utf8_text(),
        )
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``; false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing = {name.lower() for name in df.columns}
    return next(
        name for suffix in count() if (name := f"_{prefix}_{suffix}") not in existing
    )


def with_struct_fields(docs: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    temp_col = unique_column_name(docs, "fields")
    with_struct = docs.withColumn(temp_col, struct)
    return with_struct.withColumns(
        {
            field: F.col(temp_col)[field]
            for field in with_struct.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def join_document_results(
    docs: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left-join ``results`` to ``docs`` and add the columns that ``build_columns`` derives from each result struct.

    The struct is null for unmatched documents. ``results`` must have at most one row per ``row_key``.
    """
    key_col = unique_column_name(docs, "key")
    result_col = unique_column_name(docs, "found")
    result_structs = results.select(
        F.col("row_key").alias(key_col),
        F.struct(*results.drop("row_key").columns).alias(result_col),
    )
    joined = docs.withColumn(key_col, row_key()).join(result_structs, key_col, "left")
    return joined.withColumns(dict(build_columns(F.col(result_col)))).drop(
        key_col, result_col
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it for every element of an array."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
