"""Parse and validate untrusted payment CSV files line by line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from paysieve.functions.times import from_micros
from paysieve.operators.frames import with_columns_computed_once
from paysieve.operators.ordering import with_row_number
from paysieve.schemas import INT, PAYMENT_LINES, PAYMENTS, SIGNAL_COLUMNS
from paysieve.session import materialize

OK = "ok"
BAD_SHAPE = "bad_shape"


def file_name_of(column: str) -> str:
    """Map an internal column name to its field name in CSV and JSON files."""
    return "timestamp" if column == "txn_ts" else column


HEADER = ",".join(map(file_name_of, PAYMENTS.names))

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_LINE_PATTERN = rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(PAYMENTS) - 1}}}\z"
_TIMESTAMP_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_AMOUNT_PATTERN = r"^[0-9]+(\.[0-9]{1,2})?\z"
_INTEGER_PATTERN = r"^[0-9]+\z"


def _with_raw_fields(lines: DataFrame) -> DataFrame:
    """Add ``_fields``, a struct of raw field strings that is null if the line has bad quoting or a wrong field count.

    ``from_csv`` is unsuitable here: it hides malformed lines, and some characters leak into the next line.
    """
    raw_line = F.col("raw_line")

    def unquote(token: Column) -> Column:
        unescaped = F.replace(
            token.substr(F.lit(2), F.length(token) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(token.startswith('"'), unescaped).otherwise(token)

    # Fast path: most lines contain no quotes and can simply be split on commas.
    tokens = F.when(~raw_line.contains('"'), F.split(raw_line, ",")).when(
        raw_line.rlike(_LINE_PATTERN),
        F.regexp_extract_all(
            F.concat(F.lit(","), raw_line), F.lit(f",({_FIELD_PATTERN})")
        ),
    )
    fields = F.struct(
        *(
            unquote(F.get("_pieces", i)).alias(name)
            for i, name in enumerate(PAYMENTS.names)
        )
    )
    split_df = with_columns_computed_once(lines, {"_pieces": tokens})
    return with_columns_computed_once(
        split_df, {"_fields": F.when(F.array_size("_pieces") == len(PAYMENTS), fields)}
    )


def _parse_field(field: StructField) -> Column:
    """Cast a raw field to its declared type, returning null if it is empty or not in the exact expected format."""
    raw = F.col("_fields")[field.name]
    pattern = (
        _INTEGER_PATTERN
        if field.dataType == INT
        else {"txn_ts": _TIMESTAMP_PATTERN, "amount": _AMOUNT_PATTERN}.get(field.name)
    )
    return (
        F.when(raw.rlike(pattern), raw.try_cast(field.dataType))
        if pattern
        else F.when(raw != "", raw)
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Drop header lines, then add ``status`` and the typed payment columns.

    ``status`` is ``ok`` or the code of the first failed validation check. Empty or unparseable fields become null,
    and an invalid line keeps the fields that did parse. Whitespace is not trimmed.
    """
    split_df = _with_raw_fields(lines.filter(~F.col("raw_line").eqNullSafe(HEADER)))
    typed_df = with_columns_computed_once(
        split_df, {field.name: _parse_field(field) for field in PAYMENTS}
    )
    has_invalid_signal = " OR ".join(
        f"(_fields.{name} != '' AND {name} IS NULL)" for name in SIGNAL_COLUMNS
    )
    status_sql = f"""
        CASE WHEN _fields IS NULL THEN '{BAD_SHAPE}'
             WHEN transaction_id IS NULL THEN 'bad_id'
             WHEN txn_ts IS NULL THEN 'bad_time'
             WHEN amount IS NULL OR amount IN (0, double('Infinity')) THEN 'bad_amount'
             WHEN hour_of_day IS NULL OR hour_of_day > 23 THEN 'bad_hour'
             WHEN is_fraud IS NULL OR is_fraud > 1 THEN 'bad_label'
             WHEN {has_invalid_signal} THEN 'bad_signal'
             ELSE '{OK}' END
    """
    return typed_df.select(
        *lines.columns, F.expr(status_sql).alias("status"), *PAYMENTS.names
    )


def parse_well_formed_lines(lines: DataFrame) -> DataFrame:
    """Parse the lines and keep those that split into the expected fields, even if their values are invalid."""
    return parse_lines(lines).filter(F.col("status") != BAD_SHAPE)


def read_delivered_files(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files as raw lines, with a per-file ``line_id`` and the file modification time as ``delivered_at``."""
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        from_micros(F.unix_micros("_metadata.file_modification_time")).alias(
            "delivered_at"
        ),
        F.col("value").alias("raw_line"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("position"),
    )
    numbered_df = with_row_number(
        materialize(lines),
        "line_id",
        group_by=["file_name"],
        order_by=["block", "position"],
    )
    return numbered_df.select(PAYMENT_LINES.names)


def find_missing_columns(lines: DataFrame) -> list[str]:
    """Return the payment columns that are missing from the header of at least one delivered file.

    A file's first line counts as a header if it contains at least two expected column names. Files without a
    header are assumed to follow the declared schema.
    """
    expected = F.lit([file_name_of(name) for name in PAYMENTS.names])
    actual = F.split(F.translate(F.min_by("raw_line", "line_id"), '"', ""), ",")
    missing_df = lines.groupBy("file_name", "delivered_at").agg(
        F.array_except(expected, actual).alias("absent")
    )
    headers_df = missing_df.filter(F.array_size("absent") <= len(PAYMENTS) - 2)
    missing_names = {
        row[0] for row in headers_df.select(F.explode("absent")).distinct().collect()
    }
    return [name for name in PAYMENTS.names if file_name_of(name) in missing_names]
