"""Pattern checks on UPI addresses (``name@handle``). Addresses are never trimmed; flags are 0 for null input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paysieve.functions.numbers import flag

# Regexes for a valid address, a disposable name and an all-digit name.
VALID_ADDRESS_PATTERN = r"^[a-zA-Z0-9._-]+@[a-zA-Z]{3,}\n?\z"
DISPOSABLE_NAME_PATTERN = r"(usr|anon|tmp|test|fake)[0-9]+[xzqXZQ]?@"
NUMERIC_NAME_PATTERN = r"^\p{Nd}{6,}@"


def is_well_formed(address: str) -> Column:
    """Check whether the entire address matches the valid format, allowing one trailing newline."""
    return F.col(address).rlike(VALID_ADDRESS_PATTERN)


def starts_as_throwaway(address: str) -> Column:
    """Check whether the address starts with a disposable name (case-insensitive). Used by the models."""
    return F.col(address).rlike(f"(?iu)^{DISPOSABLE_NAME_PATTERN}")


def contains_throwaway(address: str) -> Column:
    """Check whether the address contains a disposable name anywhere (case-sensitive). Used by the alerts."""
    return F.col(address).rlike(DISPOSABLE_NAME_PATTERN)


def is_all_digits(address: str) -> Column:
    """Check whether the name consists of six or more Unicode digits, which is typical of bot accounts."""
    return F.col(address).rlike(NUMERIC_NAME_PATTERN)


def validity_flags() -> dict[str, Column]:
    """Return 0/1 format validity flags for ``sender_upi`` and ``receiver_upi``."""
    return {
        f"{column}_valid": flag(is_well_formed(column))
        for column in ("sender_upi", "receiver_upi")
    }


def sender_flags() -> dict[str, Column]:
    """Return 0/1 flags for disposable and all-digit names in ``sender_upi``."""
    return {
        "suspicious_upi_pattern": flag(starts_as_throwaway("sender_upi")),
        "numeric_heavy_upi": flag(is_all_digits("sender_upi")),
    }
