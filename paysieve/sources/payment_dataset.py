"""The CSV training dataset, written with a fixed schema and read according to each file's header."""

from __future__ import annotations

import csv
import logging
import re
from collections import defaultdict
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from paysieve.functions.addresses import validity_flags
from paysieve.operators.frames import union_all
from paysieve.schemas import PAYMENT_DATASET, PAYMENTS, REQUIRED_COLUMNS, TEXT
from paysieve.sources.payment_csv import OK, file_name_of

logger = logging.getLogger(__name__)

MISSING_COLUMNS = "missing_columns"
ROWS_PER_FILE = 2_000_000

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    # Without this option, the reader silently drops NUL characters inside quoted values.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def to_dataset(payments: DataFrame) -> DataFrame:
    """Return the 17 dataset columns: the 15 payment columns plus the two address validity flags."""
    return payments.select(PAYMENTS.names).withColumns(validity_flags())


def write_dataset(
    payments: DataFrame, folder: str, compression: str | None = None
) -> None:
    """Write the dataset as CSV with headers and second-precision timestamps; ``compression`` is a Spark codec name.

    Values may contain newlines, which makes the files non-splittable, so the number of rows per file is capped.
    """
    dataset = to_dataset(payments).toDF(*map(file_name_of, PAYMENT_DATASET.names))
    writer = dataset.write.options(
        **CSV_OPTIONS, emptyValue="", maxRecordsPerFile=ROWS_PER_FILE
    )
    writer.csv(folder, compression=compression)


def read_by_header(spark: SparkSession, path: str) -> DataFrame:
    """Read each file using its own header, returning ``file_name, status, absent_columns`` and the dataset columns.

    Columns may appear in any order, and unknown columns are ignored. A file missing a required column gets the status
    ``missing_columns``, and ``transaction_id`` is the only dataset column populated for its records. In accepted files,
    missing validity flags are computed, other missing columns and empty strings become null, and a malformed record
    raises an error.
    """
    return union_all(group.read(spark) for group in _group_files_by_header(spark, path))


def list_rejected_files(records: DataFrame) -> DataFrame:
    """Return ``file_name, absent_columns, records`` for each file rejected by :func:`read_by_header`."""
    rejected_df = records.filter(F.col("status") == MISSING_COLUMNS)
    return rejected_df.groupBy("file_name", "absent_columns").agg(
        F.count("*").alias("records")
    )


def read_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Read the files accepted by :func:`read_by_header`. Log rejected files, or raise if every file is rejected."""
    groups = _group_files_by_header(spark, path)
    rejected_groups = [group for group in groups if not group.usable]
    errors = [
        f"{len(group.paths)} files such as {group.paths[0]} lack {group.absent}"
        for group in rejected_groups
    ]
    if len(errors) == len(groups):
        raise ValueError(f"No file has all required columns: {'; '.join(errors)}.")
    for error in errors:
        logger.warning("Left out: %s.", error)
    return union_all(group.read(spark) for group in groups if group.usable).select(
        PAYMENT_DATASET.names
    )


class _HeaderGroup:
    """A group of CSV files that share the same header line."""

    def __init__(self, header: str, paths: Sequence[str]) -> None:
        self.paths = paths
        self._line_end = "\r\n" if header.endswith("\r") else "\n"
        self._names = next(csv.reader([header.removesuffix("\r")])) or [""]
        self.absent = [
            name
            for name in map(file_name_of, PAYMENT_DATASET.names)
            if name not in self._names
        ]
        self.usable = not set(self.absent) & set(map(file_name_of, REQUIRED_COLUMNS))

    def read(self, spark: SparkSession) -> DataFrame:
        """Read this group as described in :func:`read_by_header`. For duplicate column names, use the first."""
        fields = [
            field
            for field in PAYMENT_DATASET
            if self.usable or field.name == "transaction_id"
        ]
        fields_by_index = {
            self._names.index(name): field
            for field in fields
            if (name := file_name_of(field.name)) in self._names
        }
        schema = StructType(
            [
                fields_by_index.get(i, StructField(f"_other_{i}", TEXT))
                for i in range(len(self._names))
            ]
        )
        mode = "FAILFAST" if self.usable else "PERMISSIVE"
        options = CSV_OPTIONS | {
            "lineSep": self._line_end,
            "multiLine": "true",
            "mode": mode,
        }
        reader = spark.read.schema(schema).options(**options)
        escaped_paths = [
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(path)) for path in self.paths
        ]

        def resolve_column(field: StructField) -> Column:
            fallback = validity_flags().get(field.name) if self.usable else None
            return (
                F.col(field.name)
                if field in fields_by_index.values()
                else F.lit(fallback).cast(field.dataType)
            )

        return reader.csv(escaped_paths).select(
            F.col("_metadata.file_path").alias("file_name"),
            F.lit(OK if self.usable else MISSING_COLUMNS).alias("status"),
            F.array(*map(F.lit, self.absent))
            .cast("array<string>")
            .alias("absent_columns"),
            *(resolve_column(field).alias(field.name) for field in PAYMENT_DATASET),
        )


def _group_files_by_header(spark: SparkSession, path: str) -> list[_HeaderGroup]:
    """Group files by their first line. Like Spark's file listing, this collects only one row per file to the driver."""
    first_splits = spark.read.text(path, lineSep="\n").filter(
        F.col("_metadata.file_block_start") == 0
    )
    lines = first_splits.select(
        "_metadata.file_path",
        "value",
        F.monotonically_increasing_id().alias("position"),
    )
    paths_by_header = defaultdict(list)
    for file_path, header in sorted(
        lines.groupBy("file_path").agg(F.min_by("value", "position")).collect()
    ):
        paths_by_header[header].append(file_path)
    if not paths_by_header:
        raise FileNotFoundError(f"There is no CSV file with a header at {path}.")
    return [_HeaderGroup(*item) for item in paths_by_header.items()]
