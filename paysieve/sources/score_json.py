"""Read a scoring run's JSON output as a predictions table, without needing the model or the requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from paysieve.schemas import LONG, PREDICTIONS
from paysieve.sources import files
from paysieve.sources.json_output import JSON_OPTIONS

RESULTS_FOLDER = "results"
SUMMARY_FILE = "summary.json"
_RESULT_SCHEMA = StructType(
    [
        *(StructField(key, LONG) for key in ("request_id", "file_id", "request_no")),
        *PREDICTIONS,
    ]
)


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    """Read scoring results into the ``predictions`` columns plus the request keys, which are null if not written.

    ``path`` may point to a run directory, JSON Lines files, or JSON documents with a ``results`` array. Multiline
    documents are supported but cannot be mixed with JSON Lines under the same path.
    """
    path = (
        f"{path}/{RESULTS_FOLDER}"
        if files.exists(spark, f"{path}/{RESULTS_FOLDER}")
        else path
    )
    first_line_df = (
        spark.read.text(path, recursiveFileLookup=True)
        .filter(F.trim("value") != "")
        .limit(1)
    )
    is_multiline = not first_line_df.filter(
        F.try_parse_json("value").isNull()
    ).isEmpty()
    combined_schema = StructType(
        [*_RESULT_SCHEMA, StructField(RESULTS_FOLDER, ArrayType(_RESULT_SCHEMA))]
    )
    reader = spark.read.schema(combined_schema).options(
        **JSON_OPTIONS, mode="FAILFAST", recursiveFileLookup=True
    )
    records_df = reader.json(path, multiLine=is_multiline)
    return records_df.select(
        F.inline(F.coalesce(RESULTS_FOLDER, F.array(F.struct(*_RESULT_SCHEMA.names))))
    )
