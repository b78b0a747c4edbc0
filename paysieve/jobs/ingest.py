"""Ingest delivered CSV lines into tables. Invalid lines are quarantined and never fail a run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.addresses import validity_flags
from paysieve.operators.frames import ensure_parallelism
from paysieve.schemas import PAYMENT_DATASET, PAYMENTS
from paysieve.session import run_concurrently, materialize, stage_table
from paysieve.sources.payment_csv import OK, parse_lines
from paysieve.sources.payment_dataset import read_by_header, list_rejected_files
from paysieve.sources.store import KeyedTable, Table, register

# The key includes delivered_at so that a file resent under the same name counts as a new delivery.
LINE_KEY_COLUMNS = ["file_name", "delivered_at", "line_id"]


def _select_invalid_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("status") != OK).select(
        *LINE_KEY_COLUMNS, "raw_line", "status"
    )


def load_by_header(spark: SparkSession, path: str, location: str) -> DataFrame:
    """Load CSV files with any column order into ``payments`` and return every record with its file's status.

    Files missing required columns are listed in ``quarantine`` with those columns and do not block other files.
    A rerun overwrites both tables.
    """
    records = stage_table(read_by_header(spark, path), "records")
    Table(spark, f"{location}/quarantine").replace(list_rejected_files(records))
    Table(spark, f"{location}/payments").replace(
        records.filter(F.col("status") == OK).select(PAYMENT_DATASET.names)
    )
    return records


class LandingZone:
    """Stores each delivered line exactly once: in ``payments`` if it is valid, otherwise in ``quarantine``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._loaded = Table(spark, f"{location}/payments", time="delivered_at")
        self.quarantine = Table(spark, f"{location}/quarantine", time="delivered_at")

    def ingest(self, lines: DataFrame, name: str = "delivered_payments") -> None:
        """Append new lines and register all loaded payments for SQL queries under ``name`` (17 columns)."""
        parsed = materialize(parse_lines(ensure_parallelism(lines)))
        valid = (
            parsed.filter(F.col("status") == OK)
            .select(*PAYMENTS.names, *LINE_KEY_COLUMNS)
            .withColumns(validity_flags())
        )
        run_concurrently(
            lines.sparkSession,
            [
                lambda: self._loaded.append_missing(valid, LINE_KEY_COLUMNS),
                lambda: self.quarantine.append_missing(
                    _select_invalid_lines(parsed), LINE_KEY_COLUMNS
                ),
            ],
        )
        register(self._loaded, name, PAYMENT_DATASET.names)

    def outcomes(self) -> DataFrame:
        """Return each line's ``line_id`` and ``status``, plus the payment columns if it was loaded."""
        loaded = self._loaded.read().select(
            "line_id", F.lit(OK).alias("status"), *PAYMENT_DATASET.names
        )
        return loaded.unionByName(
            self.quarantine.read().select("line_id", "status"), allowMissingColumns=True
        )


class Ledger:
    """A payments table keyed by transaction ID and maintained by upserting new and corrected payments.

    For each ID, the valid line from the latest delivery overwrites all fields; ties go to the highest line ID.
    Merges are idempotent and independent of delivery order.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._rows = KeyedTable(
            spark,
            f"{location}/ledger",
            ["transaction_id"],
            ["delivered_at", "source_line_id"],
        )
        self.quarantine = Table(spark, f"{location}/quarantine", time="delivered_at")

    def start_from(self, payments: DataFrame) -> None:
        """Write ``payments`` as the initial snapshot, unless the ledger already exists."""
        if not self._rows.exists():
            lineage_exprs = [
                "CAST(NULL AS timestamp_ntz) AS delivered_at",
                "bigint(NULL) AS source_line_id",
            ]
            self._rows.replace(
                payments.selectExpr(
                    *PAYMENTS.names, *lineage_exprs, "'kept' AS merge_action"
                )
            )

    def merge(self, lines: DataFrame) -> None:
        """Upsert the valid lines, writing only those rows and reading only the ledger's IDs."""
        parsed = materialize(parse_lines(ensure_parallelism(lines)))
        initial_snapshot = self._rows.scan(self._rows.live()[:1]).filter(
            "merge_action != 'inserted'"
        )
        valid = parsed.filter(F.col("status") == OK)
        latest = self._rows.winners(
            valid.selectExpr(
                *PAYMENTS.names, "delivered_at", "line_id AS source_line_id"
            )
        )
        # Keep the ledger on the probe side of the join so that a small delivery does not force it to shuffle.
        matched_ids = initial_snapshot.join(
            latest, "transaction_id", "left_semi"
        ).selectExpr("transaction_id", "true AS known")
        changes = latest.join(matched_ids, "transaction_id", "left").selectExpr(
            *latest.columns, "IF(known, 'updated', 'inserted') AS merge_action"
        )
        run_concurrently(
            lines.sparkSession,
            [
                lambda: self._rows.append(changes),
                lambda: self.quarantine.append_missing(
                    _select_invalid_lines(parsed), LINE_KEY_COLUMNS
                ),
            ],
        )

    def read(self) -> DataFrame:
        """Return the current payments with ``source_line_id`` and ``merge_action`` relative to the initial snapshot."""
        return self._rows.read().drop("delivered_at")
