"""JSON output for downstream systems: JSON Lines, and documents that wrap the rows in an envelope."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from paysieve.functions.times import format_audit_timestamp
from paysieve.operators.ordering import with_row_number
from paysieve.schemas import INT, PAYMENT_DATASET, TEXT
from paysieve.session import materialize
from paysieve.sources import files
from paysieve.sources.payment_csv import file_name_of

SAMPLE_SCHEMA_VERSION = "1.0"
ROWS_PER_DOCUMENT = 100_000

# Keep null fields in the output. All timestamps are UTC, so they are written with a Z suffix.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
}


def write_json_lines(
    rows: DataFrame, folder: str, partition_by: str | None = None
) -> None:
    """Write ``rows`` as JSON Lines, with one file per partition."""
    writer = rows.write.options(**JSON_OPTIONS)
    (writer.partitionBy(partition_by) if partition_by else writer).json(folder)


def read_json_lines(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the output of :func:`write_json_lines`, failing on malformed records."""
    return (
        spark.read.schema(schema)
        .options(**JSON_OPTIONS, mode="FAILFAST")
        .json(folder)
        .select(schema.names)
    )


def write_document(
    rows: DataFrame,
    row_count: int,
    path: str,
    header: Mapping[str, str | int],
    array_key: str,
    order_by: Sequence[str],
) -> None:
    """Write a JSON object with the ``header`` fields and, under ``array_key``, the ``record`` of each row in order.

    A JSON document is not splittable, so if ``row_count`` exceeds :data:`ROWS_PER_DOCUMENT`, ``path`` becomes a
    directory. Executors then write one document per ``part=N`` partition, each with the header, ``part`` and ``parts``.
    """
    header_cols = [F.lit(value).alias(name) for name, value in header.items()]
    records = F.sort_array(F.collect_list(F.struct(*order_by, "record")))[
        "record"
    ].alias(array_key)
    if row_count <= ROWS_PER_DOCUMENT:
        json_text = rows.agg(
            F.to_json(F.struct(*header_cols, records), JSON_OPTIONS)
        ).first()[0]
        files.write_text(rows.sparkSession, path, json_text + "\n")
        return
    numbered_df = with_row_number(materialize(rows), "_number", order_by=order_by)
    parts_df = numbered_df.groupBy(
        F.ceil(F.col("_number") / ROWS_PER_DOCUMENT).alias("part")
    ).agg(records)
    document = F.struct(
        *header_cols,
        "part",
        F.lit(math.ceil(row_count / ROWS_PER_DOCUMENT)).alias("parts"),
        array_key,
    )
    parts_df.select("part", F.to_json(document, JSON_OPTIONS)).write.partitionBy(
        "part"
    ).text(path)


def write_sample_document(sample: DataFrame, path: str) -> None:
    """Write a dataset sample as a JSON document, ordered by ``sample_no``."""
    export_df = sample.withColumn("txn_ts", F.col("txn_ts").cast("string")).toDF(
        *map(file_name_of, sample.columns)
    )
    records_df = export_df.select(
        "sample_no", F.struct(*export_df.drop("sample_no").columns).alias("record")
    )
    count = sample.count()
    header = {
        "schema_version": SAMPLE_SCHEMA_VERSION,
        "generated_at": format_audit_timestamp(),
        "record_count": count,
    }
    write_document(records_df, count, path, header, "transactions", ["sample_no"])


def read_sample_document(spark: SparkSession, path: str) -> DataFrame:
    """Read a sample document into one row per record, with ``sample_no``, ``record_count`` and the dataset columns."""
    record_schema = StructType(
        [
            StructField(
                file_name_of(field.name),
                TEXT if field.name == "txn_ts" else field.dataType,
            )
            for field in PAYMENT_DATASET
        ]
    )
    schema = (
        StructType()
        .add("record_count", INT)
        .add("part", INT)
        .add("transactions", ArrayType(record_schema))
    )
    document_df = spark.read.schema(schema).json(
        path, multiLine=True, mode="FAILFAST", recursiveFileLookup=True
    )
    return document_df.select(
        "record_count", "part", F.posexplode("transactions").alias("position", "record")
    ).select(
        (
            F.zeroifnull(F.col("part") - 1) * ROWS_PER_DOCUMENT + F.col("position") + 1
        ).alias("sample_no"),
        "record_count",
        *(
            F.col("record")[file_name_of(field.name)]
            .cast(field.dataType)
            .alias(field.name)
            for field in PAYMENT_DATASET
        ),
    )
