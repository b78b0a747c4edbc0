"""Per-key event counts over trailing time windows, computed in one sorted pass.

A sliding window frame re-aggregates its rows for every output row and processes each key in a single task.
Instead, each event emits a +1 delta when it enters the window and a -1 delta when it expires, and the count is
the running sum. This is linear in the number of events, and :func:`with_running_aggregates` spreads a hot key
across many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.numbers import flag
from paysieve.functions.times import to_micros
from paysieve.operators.ordering import running_sum, with_running_aggregates
from paysieve.session import materialize_with_sum


class LookbackWindow(NamedTuple):
    """A trailing window of ``span`` microseconds (None for unbounded) over the events that match ``counted``.

    ``includes_present`` controls whether an event is counted at its own timestamp. With ``wait``, an event is
    not counted until it is that many microseconds old; this does not delay its expiry.
    """

    counted: Column
    span: int | None
    includes_present: bool = False
    wait: Column | None = None


def with_lookback_counts(
    events: DataFrame, key: str, time: str, lookbacks: Mapping[str, LookbackWindow]
) -> DataFrame:
    """Add one count column per lookback window.

    An event exactly ``span`` old is still counted, and rows with a null key get a count of 0. ``events`` is
    materialized once to shared storage.
    """

    def build_delta_struct(delay: Column, deltas: Mapping[str, Column]) -> Column:
        delta_cols = (
            deltas.get(name, F.lit(0)).alias(f"_change_{name}") for name in lookbacks
        )
        return F.struct(delay.cast("long").alias("_delay"), *delta_cols)

    immediate_deltas, delayed_deltas = {}, []
    for name, (condition, span, includes_present, wait) in lookbacks.items():
        is_counted = F.col(key).isNotNull() & condition
        start_offset = F.lit(0 if includes_present else 1)
        if wait is not None:
            start_offset = F.greatest(start_offset, wait)
        if span is not None:
            is_counted &= start_offset <= span
            delayed_deltas.append((F.lit(span + 1), name, -flag(is_counted)))
        if includes_present:
            immediate_deltas[name] = flag(is_counted & (start_offset == 0))
        if wait is not None or not includes_present:
            delayed_deltas.append(
                (
                    F.greatest(start_offset, F.lit(1)),
                    name,
                    flag(is_counted & (start_offset > 0)),
                )
            )
    delta_structs = [
        build_delta_struct(F.lit(0), immediate_deltas),
        *(
            build_delta_struct(delay, {name: delta})
            for delay, name, delta in delayed_deltas
        ),
    ]

    materialized_df, timeline_row_count = materialize_with_sum(
        events, sum((F.abs(delta) for _, _, delta in delayed_deltas), F.lit(1))
    )
    is_event_or_delta = " OR ".join(
        ["_delay = 0", *(f"_change_{name} != 0" for name in lookbacks)]
    )
    timeline_df = materialized_df.select("*", F.inline(F.array(*delta_structs))).filter(
        is_event_or_delta
    )
    counts_df = with_running_aggregates(
        timeline_df.withColumn("_at", to_micros(time) + F.col("_delay")),
        {name: running_sum(f"_change_{name}") for name in lookbacks},
        group_by=[key],
        order_by=["_at"],
        known_rows=timeline_row_count,
    )
    return counts_df.filter("_delay = 0").select(*events.columns, *lookbacks)
