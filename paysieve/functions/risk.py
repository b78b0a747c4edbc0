"""Risk bands for a fraud probability, and the human-readable explanations shown with a score."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from paysieve.functions.addresses import starts_as_throwaway
from paysieve.functions.signals import (
    HIGH_AMOUNT_THRESHOLD,
    MICRO_AMOUNT_THRESHOLD,
    NIGHT_END_HOUR,
)
from paysieve.schemas import NO_TRANSACTION_ID

# Inclusive lower probability bounds of the HIGH and MEDIUM bands.
HIGH_RISK_THRESHOLD = 0.70
MEDIUM_RISK_THRESHOLD = 0.40


class Rule(NamedTuple):
    """A fraud condition and its message; ``%d`` in the message is filled from the column named by ``quoted``."""

    holds: Column
    message: str
    quoted: str | None = None

    def text(self) -> Column:
        """Return the message formatted for the current row."""
        if self.quoted is None:
            return F.lit(self.message)
        return F.format_string(self.message, F.col(self.quoted).cast("long"))


# Explanation messages, in display order. Downstream systems match on their exact wording.
NO_SIGNAL_MESSAGE = "No dominant fraud signals; model flagged via combined risk score"


def explanation_rules() -> list[Rule]:
    """Return the nine fraud explanation rules; null values never match."""
    return [
        Rule(
            F.col("amount") > HIGH_AMOUNT_THRESHOLD, "High-value transaction (>₹40,000)"
        ),
        Rule(
            F.col("hour_of_day") < NIGHT_END_HOUR,
            "Initiated during late-night hours (00:00–04:00)",
        ),
        Rule(F.col("new_device") != 0, "New/unrecognised device used"),
        Rule(F.col("location_mismatch") != 0, "Location mismatch detected"),
        Rule(F.col("prior_fraud_flag") != 0, "Sender account has prior fraud flag"),
        Rule(
            F.col("velocity_1hr") >= 10,
            "High transaction velocity (%d txns/hr)",
            "velocity_1hr",
        ),
        Rule(
            F.col("failure_count_24hr") >= 3,
            "Multiple recent failures (%d in 24hr)",
            "failure_count_24hr",
        ),
        Rule(
            starts_as_throwaway("sender_upi"),
            "Suspicious UPI ID pattern detected (regex match)",
        ),
        Rule(
            F.col("amount") < MICRO_AMOUNT_THRESHOLD,
            "Micro-transaction — possible card/account testing",
        ),
    ]


def explanation() -> Column:
    """Return an array of the messages of all matching rules, or the no-signal message if none match.

    ``concat_ws`` and ``split`` drop the unmatched rules because they support codegen, unlike an array filter.
    """
    messages = F.concat_ws(
        "\n", *(F.when(rule.holds, rule.text()) for rule in explanation_rules())
    )
    return F.split(
        F.coalesce(F.nullif(messages, F.lit("")), F.lit(NO_SIGNAL_MESSAGE)), "\n"
    )


def has_transaction_id() -> Column:
    """Check for a non-null, non-placeholder ID. Rows without one share a join key, so they are dropped before joins."""
    return F.col("transaction_id").isNotNull() & (
        F.col("transaction_id") != NO_TRANSACTION_ID
    )


def risk_label(probability_col: str = "fraud_probability") -> Column:
    """Map a probability to ``HIGH``, ``MEDIUM`` or ``LOW``; null for a null probability."""
    prob = F.col(probability_col)
    return (
        F.when(prob >= HIGH_RISK_THRESHOLD, "HIGH")
        .when(prob >= MEDIUM_RISK_THRESHOLD, "MEDIUM")
        .when(prob.isNotNull(), "LOW")
    )


def risk_band_columns() -> dict[str, Column]:
    """Round ``fraud_probability`` to four places, deriving the risk label and prediction from the unrounded value."""
    return {
        "fraud_probability": F.round("fraud_probability", 4),
        "risk_label": risk_label(),
        "predicted_fraud": (F.col("fraud_probability") >= HIGH_RISK_THRESHOLD).cast(
            "int"
        ),
    }


def risk_label_count_aggs() -> list[Column]:
    """Return aggregates that count the rows with a ``risk_label``, in total and per band."""
    band_counts = [
        F.count_if(F.col("risk_label") == label).alias(f"{label.lower()}_risk_count")
        for label in ("HIGH", "MEDIUM", "LOW")
    ]
    return [F.count("risk_label").alias("total"), *band_counts]
