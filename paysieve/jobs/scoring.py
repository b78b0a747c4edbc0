"""Batch scoring with a saved model. This module performs inference only.

By default, requests are scored as provided. With ``enrich``, a job first fills in any missing sender profile and
bank and category codes from the lookups saved with the model, so that the features are consistent with training.
Newer ``profiles`` can override the saved ones; the codes always come from the saved model.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.risk import risk_label_count_aggs
from paysieve.functions.times import (
    format_audit_timestamp,
    period_start,
    utc_now,
    within_months,
)
from paysieve.ml.bundle import ModelBundle
from paysieve.ml.features import SenderLookup
from paysieve.operators.frames import ensure_parallelism
from paysieve.session import run_concurrently, materialize, stage_table
from paysieve.sources import files
from paysieve.sources.json_output import (
    read_json_lines,
    write_document,
    write_json_lines,
)
from paysieve.sources.request_json import (
    accepted,
    parse_documents,
    parse_messages,
    rejected,
)
from paysieve.sources.score_json import RESULTS_FOLDER, SUMMARY_FILE
from paysieve.sources.store import Table, CommitLog, register

logger = logging.getLogger(__name__)

MONTHS_PER_PERIOD = {"month": 1, "quarter": 3, "year": 12}


@dataclass(frozen=True)
class ScoringRun:
    """What a run wrote to its folder: ``results`` and ``quarantine`` as JSON Lines, and ``summary.json``."""

    folder: str
    results: DataFrame
    quarantine: DataFrame
    summary: dict[str, str | int]
    keys: Sequence[str]

    def write_document(self, path: str) -> None:
        """Write the summary followed by the ``results`` as a JSON document, split into parts if it is large."""
        records = self.results.select(*self.keys, F.struct("*").alias("record"))
        write_document(
            records,
            self.summary["total"],
            path,
            self.summary,
            RESULTS_FOLDER,
            self.keys,
        )


def load_scorer(
    spark: SparkSession,
    model_location: str,
    enrich: bool = False,
    profiles: SenderLookup | None = None,
) -> ModelBundle:
    """Load the latest model at ``model_location``, including its lookups if ``enrich`` or ``profiles`` is set."""
    bundle = ModelBundle.load(
        spark, model_location, with_lookups=enrich or profiles is not None
    )
    return (
        replace(bundle, lookups=replace(bundle.lookups, senders=profiles))
        if profiles
        else bundle
    )


def score_documents(
    documents: DataFrame, model: ModelBundle | str, location: str
) -> ScoringRun:
    """Score all requests in JSON documents (``file_id, json_text``) with a bundle or the latest model at a path."""
    return _run_scoring(
        parse_documents(ensure_parallelism(documents)),
        ["file_id", "request_no"],
        model,
        location,
    )


def score_messages(
    messages: DataFrame, model: ModelBundle | str, location: str
) -> ScoringRun:
    """Score single-request messages (``request_id, payload``), once per request."""
    return _run_scoring(parse_messages(messages), ["request_id"], model, location)


def score_payload(
    spark: SparkSession, payload: str, model: ModelBundle | str, location: str
) -> ScoringRun:
    """Score one request given as a JSON string."""
    message = spark.sql(
        "SELECT 1L AS request_id, :payload AS payload", {"payload": payload}
    )
    return score_messages(message, model, location)


def _run_scoring(
    parsed: DataFrame, keys: Sequence[str], model: ModelBundle | str, location: str
) -> ScoringRun:
    spark = parsed.sparkSession
    now = utc_now()
    observation = Observation()
    bundle = load_scorer(spark, model) if isinstance(model, str) else model
    parsed = materialize(parsed)
    requests = (
        bundle.lookups.enrich(accepted(parsed)) if bundle.lookups else accepted(parsed)
    )
    scored = bundle.score(requests, keys, now).observe(
        observation, *risk_label_count_aggs()
    )
    invalid = rejected(parsed)
    with CommitLog(spark, location).new_version() as folder:

        def write_output(df: DataFrame, name: str) -> DataFrame:
            write_json_lines(df, f"{folder}/{name}")
            return read_json_lines(spark, f"{folder}/{name}", df.schema)

        write_tasks = [
            lambda: write_output(scored, RESULTS_FOLDER),
            lambda: write_output(invalid, "quarantine"),
        ]
        results, quarantine = run_concurrently(spark, write_tasks)
        summary = {"scored_at": format_audit_timestamp(now), **observation.get}
        files.write_json(spark, f"{folder}/{SUMMARY_FILE}", summary)
    logger.info("Scored with %s: %s", bundle.name, summary)
    return ScoringRun(folder, results, quarantine, summary, keys)


def backfill(
    payments: DataFrame,
    model_location: str,
    location: str,
    period: str = "quarter",
    name: str = "scored_payments",
) -> DataFrame:
    """Score payments missing from the predictions table at ``location`` as requests, and return the full table.

    Each ``period`` (month, quarter or year) is committed separately, so an interruption loses at most one
    period's work. The table is also registered for SQL queries under ``name``.
    """
    spark = payments.sparkSession
    bundle = ModelBundle.load(spark, model_location)
    table = Table(spark, location)
    pending = (
        stage_table(table.missing(payments, ["transaction_id"]), "pending")
        if table.exists()
        else payments
    )
    for (start,) in sorted(
        pending.select(period_start("txn_ts", period)).distinct().collect()
    ):
        table.append(
            bundle.score(
                pending.filter(
                    within_months("txn_ts", start, MONTHS_PER_PERIOD[period])
                )
            )
        )
    if not table.exists():
        table.append(bundle.score(pending))
    register(table, name)
    return table.read()
