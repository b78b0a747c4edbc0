"""Signals derived from each sender's history, for logs that lack them. Later rows never leak into earlier ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.numbers import to_cents, flag, from_cents
from paysieve.functions.signals import time_features, with_rule_features
from paysieve.functions.times import DAY_MICROS, HOUR_MICROS, to_micros, whole_days
from paysieve.operators.lookback import LookbackWindow, with_lookback_counts
from paysieve.operators.lookup import join_lookup, salted_join
from paysieve.operators.ordering import (
    running_count,
    running_max,
    running_sum,
    with_row_number,
    with_running_aggregates,
)
from paysieve.schemas import SIGNAL_COLUMNS
from paysieve.session import materialize

# Input columns required by each history signal, in addition to the attempt's id, sender and timestamp.
SIGNAL_INPUT_COLUMNS = {
    "velocity_1hr": (),
    "prior_fraud_flag": ("is_fraud",),
    "failure_count_24hr": ("outcome",),
}
HISTORY_COLUMNS = ("attempt_id", "sender_upi", "attempted_at", "outcome", "is_fraud")


def _lookback_specs() -> dict[str, LookbackWindow]:
    return {
        "velocity_1hr": LookbackWindow(F.lit(True), HOUR_MICROS, includes_present=True),
        "prior_fraud_flag": LookbackWindow(F.col("is_fraud") == 1, None),
        "failure_count_24hr": LookbackWindow(
            F.col("outcome").rlike(r"(?i)^failed\z"), DAY_MICROS
        ),
    }


def with_history_signals(
    attempts: DataFrame, *signals: str, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Deduplicate attempts and add the requested signals. For an attempt at time ``t``:

    * ``velocity_1hr``: the number of the sender's attempts in ``[t - 1h, t]``, including this one.
    * ``failure_count_24hr``: the number of the sender's failed attempts in ``[t - 24h, t)``.
    * ``prior_fraud_flag``: 1 if any strictly earlier attempt by the sender is labelled fraud.
    """
    lookbacks = _lookback_specs()
    final_exprs = {
        "velocity_1hr": F.greatest("velocity_1hr", F.lit(1)),
        "prior_fraud_flag": flag(F.col("prior_fraud_flag") > 0),
    }
    input_cols = [
        column for signal in signals for column in SIGNAL_INPUT_COLUMNS[signal]
    ]
    deduplicated = attempts.select(
        "attempt_id", "sender_upi", "attempted_at", *input_cols, *keep
    ).distinct()
    with_counts = with_lookback_counts(
        deduplicated,
        "sender_upi",
        "attempted_at",
        {name: lookbacks[name] for name in signals},
    )
    return with_counts.withColumns(
        {name: final_exprs[name] for name in signals if name in final_exprs}
    )


def with_point_in_time_signals(
    new_attempts: DataFrame, history: DataFrame
) -> DataFrame:
    """Add the :func:`with_history_signals` signals as of each attempt's arrival, ordered by ``received_at``, then id.

    ``new_attempts`` must be materialized and deduplicated. ``history`` holds the :data:`HISTORY_COLUMNS` of all
    attempts that arrived before them.

    An attempt counts towards another only if it precedes it in both event time and arrival order. An attempt is
    *late* if one from the same sender with an equal or later event time arrived before it. Anything newer than the
    sender's maximum event time at that point must have arrived afterwards, so once a late attempt's ``wait`` has
    elapsed, event time alone determines whether it counts. A single sorted pass therefore handles everything except
    some pairs of late attempts.
    """
    arrival_order = [to_micros("received_at"), F.col("attempt_id")]
    # Among attempts with the same event time, the first to arrive has the largest key.
    event_key = F.struct(
        to_micros("attempted_at").alias("at"), *map(F.bitwise_not, arrival_order)
    )
    with_sender = new_attempts.filter(F.col("sender_upi").isNotNull()).select(
        *HISTORY_COLUMNS, "received_at"
    )
    max_key_agg = {"leader": running_max(event_key)}
    with_max_key = with_running_aggregates(
        with_sender,
        max_key_agg,
        group_by=["sender_upi"],
        order_by=["received_at", "attempt_id"],
    )
    wait_micros = F.when(
        F.col("leader") > event_key, F.col("leader.at") - to_micros("attempted_at") + 1
    )
    with_wait = materialize(
        with_max_key.select(*with_sender.columns, wait_micros.alias("wait"))
    )

    lookbacks = {
        name: spec._replace(wait=F.col("wait"))
        for name, spec in _lookback_specs().items()
    }
    all_attempts = with_wait.select(
        *HISTORY_COLUMNS, "wait", F.lit(True).alias("is_new")
    ).unionByName(history, allowMissingColumns=True)
    event_time_counts = with_lookback_counts(
        all_attempts, "sender_upi", "attempted_at", lookbacks
    ).filter("is_new")
    is_late = F.col("wait").isNotNull()
    # A late attempt's wait excludes it at its own timestamp, but it must still count towards its own velocity.
    event_time_counts = event_time_counts.withColumn(
        "velocity_1hr", F.col("velocity_1hr") + flag(is_late)
    )
    partial_counts = event_time_counts.select("attempt_id", *lookbacks).unionByName(
        _late_arrival_counts(with_wait.filter(is_late))
    )
    totals = partial_counts.groupBy("attempt_id").agg(
        *(F.sum(name).alias(name) for name in lookbacks)
    )
    return new_attempts.join(totals, "attempt_id", "left").withColumns(
        {
            "velocity_1hr": F.coalesce("velocity_1hr", F.lit(1)),
            "prior_fraud_flag": flag(F.col("prior_fraud_flag") > 0),
            "failure_count_24hr": F.zeroifnull("failure_count_24hr"),
        }
    )


def _late_arrival_counts(late_attempts: DataFrame) -> DataFrame:
    """Count what late attempts contribute to other late attempts during their ``wait``, as partial counts to be summed.

    Each sender's attempts are numbered in arrival order, and any two numbers have exactly one highest differing bit.
    For each bit, attempts are grouped by the bits above it. Within a group, attempts with a 0 bit arrived before those
    with a 1 bit and count towards them, so only event time remains to be compared.
    """
    late_attempts = materialize(late_attempts)
    ranked = with_row_number(
        late_attempts,
        "number",
        group_by=["sender_upi"],
        order_by=["received_at", "attempt_id"],
    )
    indexed = materialize(
        ranked.selectExpr(*HISTORY_COLUMNS, "wait", "number - 1 AS number")
    )
    max_indexes = (
        late_attempts.groupBy("sender_upi")
        .agg((F.count("*") - 1).alias("last"))
        .filter("last > 0")
    )
    bit_lengths = materialize(
        max_indexes.selectExpr("sender_upi", "length(bin(last)) AS bits")
    )
    exploded = salted_join(indexed, bit_lengths, "sender_upi").withColumn(
        "bit", F.expr("explode(sequence(0, bits - 1))")
    )
    with_group_key = exploded.selectExpr(
        *HISTORY_COLUMNS,
        "wait",
        "concat_ws(':', bit, shiftright(number, bit + 1), sender_upi) AS peers",
        "getbit(number, bit) = 1 AS is_later",
    )
    is_earlier = ~F.col("is_later")
    full_lookbacks = {
        name: spec._replace(counted=spec.counted & is_earlier)
        for name, spec in _lookback_specs().items()
    }
    delayed_lookbacks = {
        f"waited_{name}": spec._replace(wait=F.col("wait"))
        for name, spec in full_lookbacks.items()
    }
    with_counts = with_lookback_counts(
        with_group_key.drop("sender_upi"),
        "peers",
        "attempted_at",
        full_lookbacks | delayed_lookbacks,
    )
    return with_counts.filter("is_later").selectExpr(
        "attempt_id", *(f"{name} - waited_{name} AS {name}" for name in full_lookbacks)
    )


def compute_history_signal(attempts: DataFrame, signal: str) -> DataFrame:
    """Return ``attempt_id`` and a single signal from :func:`with_history_signals`."""
    return with_history_signals(attempts, signal).select("attempt_id", signal)


def prior_fraud_flags(attempts: DataFrame) -> DataFrame:
    """Return ``attempt_id`` and ``prior_fraud_flag``, using each sender's first fraud timestamp to avoid a sort."""
    fraud_attempts = attempts.filter(F.col("is_fraud") == 1)
    first_frauds = materialize(
        fraud_attempts.groupBy("sender_upi").agg(
            F.min("attempted_at").alias("first_fraud_at")
        )
    )
    has_prior_fraud = flag(F.col("attempted_at") > F.col("first_fraud_at")).alias(
        "prior_fraud_flag"
    )
    return (
        join_lookup(attempts, first_frauds, "sender_upi")
        .select("attempt_id", has_prior_fraud)
        .distinct()
    )


def attempt_risk_signals(attempts: DataFrame) -> DataFrame:
    """Derive each attempt's hour of day, six signals and rule-based risk score from the attempt log alone."""
    signals = with_history_signals(
        attempts, *SIGNAL_INPUT_COLUMNS, keep=("new_device", "location_mismatch")
    )
    scored = with_rule_features(signals.withColumns(time_features("attempted_at")))
    return scored.select("attempt_id", "hour_of_day", *SIGNAL_COLUMNS, "risk_score")


def point_in_time_rfm(payments: DataFrame) -> DataFrame:
    """Compute each payment's recency, frequency and monetary value from its sender's strictly earlier payments."""
    has_sender = F.col("sender_upi").isNotNull()
    with_sender = payments.filter(has_sender).select(
        "transaction_id", "sender_upi", "amount", to_micros("txn_ts").alias("at")
    )
    history = with_running_aggregates(
        with_sender,
        {
            "previous_at": running_max("at"),
            "payments": running_count(),
            "spent": running_sum(to_cents("amount")),
        },
        group_by=["sender_upi"],
        order_by=["at"],
        strictly_earlier=True,
    )
    without_sender = payments.filter(~has_sender).selectExpr(
        "transaction_id", "0L AS payments", "0L AS spent"
    )
    return history.unionByName(without_sender, allowMissingColumns=True).select(
        "transaction_id",
        whole_days(F.col("at") - F.col("previous_at")).alias("prior_recency"),
        F.col("payments").alias("prior_frequency"),
        from_cents("spent").alias("prior_monetary"),
    )
