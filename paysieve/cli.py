"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from paysieve.analytics.quality import acceptance_checks, delivery_checks
from paysieve.jobs import chain, exports, preparation, publish, scoring, training
from paysieve.jobs.ingest import LandingZone, Ledger, load_by_header
from paysieve.jobs.upkeep import LatestPredictions, SenderProfiles
from paysieve.ml import kernel_svm
from paysieve.ml.features import FeatureLookups
from paysieve.plans import catalog
from paysieve.schemas import SVM
from paysieve.session import build_session, byte_size
from paysieve.sources.locations import read_staged_input, read_input
from paysieve.sources.tables import register_tables, stream_table
from paysieve.streaming.alerts import AnomalyAlerts, MissedFraudAlerts, VelocityAlerts
from paysieve.streaming.attempts import AttemptScorer
from paysieve.streaming.retraining import Retrainer
from paysieve.streaming.scoring import LiveScorer
from paysieve.streaming.totals import FraudTrend, RiskLabelCounts, SenderTotals

Arguments = argparse.Namespace

# Maps each streaming job name to its class and source tables.
STREAMS = {
    "fraud-trend": (FraudTrend, ["payments"]),
    "sender-totals": (SenderTotals, ["payments"]),
    "risk-label-counts": (RiskLabelCounts, ["predictions"]),
    "anomaly-alerts": (AnomalyAlerts, ["payments"]),
    "missed-fraud": (MissedFraudAlerts, ["payments", "predictions"]),
    "velocity-alerts": (VelocityAlerts, ["payment_attempts"]),
}

_OPTION_HELP = {
    "data": "folder that holds the tables as <name>.parquet",
    "payments": "input: the labelled payments",
    "predictions": "input: the logged predictions",
    "lines": "input: the delivered CSV lines",
    "files": "path or pattern of CSV files with headers",
    "model": "location of the model versions",
    "output": "location to write to",
    "name": "DATABASE.NAME under which to enter the table in the catalog",
    "period": "name of the period that the payments cover, such as 2025-12",
}


def _write_or_show(df: DataFrame, args: Arguments) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query, and show its result or write it as Parquet."""
    _write_or_show(catalog.queries()[args.name](spark, args.data), args)


def sql(spark: SparkSession, args: Arguments) -> None:
    """Run an ad hoc Spark SQL statement, with the data folder's tables registered by name."""
    register_tables(spark, args.data)
    _write_or_show(spark.sql(args.statement), args)


def validate(spark: SparkSession, args: Arguments) -> int:
    """Run the acceptance checks on payments or raw CSV lines; exits with 1 if any fails."""
    df = read_input(spark, args.input)
    checks = (delivery_checks if "raw_line" in df.columns else acceptance_checks)(
        df, args.input
    ).collect()
    for check in checks:
        print(
            f"{'ok' if check.passed else 'FAILED':<7}{check.check_name}: {check.observed}"
        )
    return int(not all(check.passed for check in checks))


def ingest(spark: SparkSession, args: Arguments) -> None:
    """Load raw CSV lines into a typed table, and quarantine invalid records."""
    LandingZone(spark, args.output).ingest(read_input(spark, args.lines), args.name)


def load_dataset(spark: SparkSession, args: Arguments) -> None:
    """Load CSV files by header column names, and quarantine files that lack a required column."""
    load_by_header(spark, args.files, args.output).groupBy(
        "status", "absent_columns"
    ).count().show(truncate=False)


def merge(spark: SparkSession, args: Arguments) -> None:
    """Merge raw CSV lines into a ledger table, which is initialized from the payments."""
    ledger = Ledger(spark, args.output)
    ledger.start_from(read_input(spark, args.payments))
    ledger.merge(read_input(spark, args.lines))


def upsert_predictions(spark: SparkSession, args: Arguments) -> None:
    """Upsert the latest prediction for each payment and model."""
    LatestPredictions(spark, args.output).upsert(read_input(spark, args.predictions))


def refresh_profiles(spark: SparkSession, args: Arguments) -> None:
    """Incrementally update the stored sender profiles with one period's new payments."""
    SenderProfiles(spark, args.output).refresh(
        read_input(spark, args.payments), args.period
    )


def reports(spark: SparkSession, args: Arguments) -> None:
    """Publish the fraud reports."""
    payments = read_staged_input(spark, args.payments)
    predictions = read_input(spark, args.predictions)
    publish.publish_reports(payments, predictions, args.output, args.only).show(
        truncate=False
    )


def explore(spark: SparkSession, args: Arguments) -> None:
    """Publish the tables behind the exploratory charts."""
    publish.publish_exploration(
        read_staged_input(spark, args.payments), args.output
    ).show(truncate=False)


def export_dataset(spark: SparkSession, args: Arguments) -> None:
    """Export the payments as a CSV dataset."""
    print(exports.export_dataset(read_input(spark, args.payments), args.output))


def export_sample(spark: SparkSession, args: Arguments) -> None:
    """Export a class-balanced sample as a JSON document."""
    print(
        exports.export_sample(read_input(spark, args.payments), args.output, args.size)
    )


def export_predictions(spark: SparkSession, args: Arguments) -> None:
    """Export each model's logged scores as JSON."""
    exports.export_predictions(read_input(spark, args.predictions), args.output).show(
        truncate=False
    )


def prepare(spark: SparkSession, args: Arguments) -> None:
    """Publish the scaled, balanced training set, the test set and the scaler parameters."""
    print(
        preparation.publish_training_set(
            read_staged_input(spark, args.payments), args.output
        )
    )


def publish_lookups(spark: SparkSession, args: Arguments) -> None:
    """Publish the sender profiles and the bank and category encodings, for scoring with --lookups."""
    FeatureLookups.fit(read_staged_input(spark, args.payments)).save(args.output)


def train(spark: SparkSession, args: Arguments) -> None:
    """Fit the classifiers and publish the best one with a report."""
    fit_svm = partial(
        kernel_svm.KernelSvmModel.fit,
        landmarks=args.svm_landmarks,
        max_passes=args.svm_max_passes,
    )
    available_trainers = training.STANDARD_RECIPES | {SVM: fit_svm}
    trainers = {
        name: available_trainers[name] for name in args.only or available_trainers
    }
    training.train_and_select(
        read_staged_input(spark, args.payments), args.model, trainers, args.task_size
    )
    report = training.read_report(spark, args.model)
    training.report_by_model(report).show(truncate=False)
    training.report_by_class(report).show(truncate=False)


def score(spark: SparkSession, args: Arguments) -> None:
    """Score request files, a table of single requests, or one JSON string."""
    profiles = (
        FeatureLookups.load(spark, args.lookups).senders if args.lookups else None
    )
    requests = None if args.requests is None else read_input(spark, args.requests)
    model = scoring.load_scorer(spark, args.model, args.enrich, profiles)
    if requests is None:
        run = scoring.score_payload(spark, args.json, model, args.output)
        for row in run.results.collect() + run.quarantine.collect():
            print(json.dumps(row.asDict(), default=str, ensure_ascii=False))
    else:
        score_fn = (
            scoring.score_documents
            if "json_text" in requests.columns
            else scoring.score_messages
        )
        run = score_fn(requests, model, args.output)
    if args.document:
        run.write_document(f"{run.folder}/predictions.json")
    print(json.dumps({"folder": run.folder, **run.summary}))


def backfill(spark: SparkSession, args: Arguments) -> None:
    """Score the payments that are missing from a predictions table."""
    scoring.backfill(
        read_input(spark, args.payments), args.model, args.output, name=args.name
    )


def run_chain(spark: SparkSession, args: Arguments) -> None:
    """Export, train, score the sample and report false negatives, resuming if interrupted."""
    results = chain.run_train_score_review(
        read_input(spark, args.payments), args.output
    )
    results.groupBy("model_used", "is_fraud", "predicted_fraud").count().show(
        truncate=False
    )


def stream(spark: SparkSession, args: Arguments) -> None:
    """Incrementally update a table of totals or alerts as input files arrive."""
    job_cls, source_tables = STREAMS[args.job]
    input_streams = [stream_table(spark, args.data, name) for name in source_tables]
    job_cls(spark, args.output).start(
        *input_streams, interval=args.interval
    ).awaitTermination()


def score_stream(spark: SparkSession, args: Arguments) -> None:
    """Score requests as they arrive, always with the latest published model."""
    requests = stream_table(spark, args.data, "score_requests")
    LiveScorer(spark, args.model, args.output, args.enrich).start(
        requests, args.interval
    ).awaitTermination()


def score_attempts(spark: SparkSession, args: Arguments) -> None:
    """Score gateway payment attempts as they arrive, using each sender's history to date."""
    attempts = stream_table(spark, args.data, "payment_attempts", whole_backlog=True)
    AttemptScorer(spark, args.model, args.output).start(
        attempts, args.interval
    ).awaitTermination()


def retrain(spark: SparkSession, args: Arguments) -> None:
    """Publish a new best model whenever enough new labelled payments have arrived."""
    payments = stream_table(spark, args.data, "payments")
    Retrainer(spark, args.model, args.output, args.min_growth).start(
        payments, args.interval
    ).awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="paysieve",
        description="Payment-fraud analytics on Apache Spark.",
        epilog="inputs:\n"
        + inspect.getdoc(read_input).split("\n\n", 1)[1].replace("``", ""),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        handler: Callable[[SparkSession, Arguments], int | None],
        *required_options: str,
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for option in required_options:
            command.add_argument(
                f"--{option}", required=True, help=_OPTION_HELP[option]
            )
        return command

    command = add_command("query", query, "data")
    command.add_argument(
        "name",
        choices=list(catalog.queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    add_command("sql", sql, "data").add_argument(
        "statement", help="such as 'SELECT count(*) FROM payments'"
    )
    for command in (subparsers.choices["query"], subparsers.choices["sql"]):
        command.add_argument("--output", help="new folder for the result")
        command.add_argument(
            "--rows",
            type=int,
            default=20,
            help="rows to show when there is no --output",
        )
    add_command("validate", validate).add_argument(
        "input", help="input: payments or delivered lines"
    )
    command = add_command("ingest", ingest, "lines", "output")
    command.add_argument(
        "--name", default="delivered_payments", help=_OPTION_HELP["name"]
    )
    add_command("load-dataset", load_dataset, "files", "output")
    add_command("merge", merge, "payments", "lines", "output")
    add_command("upsert-predictions", upsert_predictions, "predictions", "output")
    add_command("refresh-profiles", refresh_profiles, "payments", "period", "output")
    command = add_command("reports", reports, "payments", "predictions", "output")
    command.add_argument(
        "--only", nargs="+", default=(), metavar="REPORT", help="publish just these"
    )
    add_command("explore", explore, "payments", "output")
    add_command("export-dataset", export_dataset, "payments", "output")
    add_command("export-sample", export_sample, "payments", "output").add_argument(
        "--size", type=int, default=1000
    )
    add_command("export-predictions", export_predictions, "predictions", "output")
    add_command("prepare", prepare, "payments", "output")
    add_command("lookups", publish_lookups, "payments", "output")
    command = add_command("train", train, "payments", "model")
    command.add_argument(
        "--only",
        nargs="+",
        choices=list(training.STANDARD_RECIPES),
        help="fit just these",
    )
    command.add_argument(
        "--task-size",
        type=byte_size,
        help="examples per task, such as 32MB; by default 4 to 128MB",
    )
    command.add_argument(
        "--svm-landmarks",
        type=int,
        default=kernel_svm.NUM_LANDMARKS,
        help="more are slower but closer",
    )
    command.add_argument(
        "--svm-max-passes",
        type=int,
        default=kernel_svm.MAX_PASSES,
        help="warn and stop after these",
    )
    command = add_command("score", score, "model", "output")
    command.add_argument(
        "--document",
        action="store_true",
        help="also write predictions.json, in parts if large",
    )
    command.add_argument(
        "--lookups",
        help="enrich, but with the newer sender profiles published at this location",
    )
    request_group = command.add_mutually_exclusive_group(required=True)
    request_group.add_argument(
        "--requests", help="input: request documents or single requests"
    )
    request_group.add_argument("--json", help="one request as a JSON object")
    command = add_command("backfill", backfill, "payments", "model", "output")
    command.add_argument("--name", default="scored_payments", help=_OPTION_HELP["name"])
    add_command("chain", run_chain, "payments", "output")
    add_command("stream", stream, "data", "output").add_argument(
        "job", choices=list(STREAMS)
    )
    add_command("score-stream", score_stream, "data", "model", "output")
    for name in ("score", "score-stream"):
        subparsers.choices[name].add_argument(
            "--enrich", action="store_true", help="fill gaps from the model's lookups"
        )
    add_command("score-attempts", score_attempts, "data", "model", "output")
    command = add_command("retrain", retrain, "data", "model", "output")
    command.add_argument(
        "--min-growth",
        type=float,
        default=0.05,
        help="share by which the payments must have grown",
    )
    for name in ("stream", "score-stream", "score-attempts", "retrain"):
        subparsers.choices[name].add_argument(
            "--interval", help="such as '30 seconds'; without it, catch up and stop"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return its exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("paysieve").setLevel(logging.INFO)
    try:
        return args.run(SparkSession.getActiveSession() or build_session(), args) or 0
    except (FileNotFoundError, ValueError) as exc:
        print(f"paysieve: {exc}", file=sys.stderr)
        return 2
