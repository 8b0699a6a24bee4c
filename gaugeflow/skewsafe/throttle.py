"""Rate limiting: emit a key's first event, then each one at least a period after the last emitted.

Each decision depends on the previous one, but a hot key does not have to be scanned by one task.
The phase of the emitted events (timestamp modulo the period) never decreases until a period passes
without one. So if events are partitioned into phase bands, the chain of emitted events always
enters a band at that band's first event in some period. Each band computes, in parallel, the
subchain that follows from each of these few entry points, and only the subchains are merged per
key.
"""

from collections.abc import Sequence
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    concat,
    explode,
    lit,
    pmod,
    sort_array,
    struct,
    try_element_at,
    when,
)

from gaugeflow.functions.instants import to_micros
from gaugeflow.skewsafe.segments import IS_HOT, SEGMENT, Cuts


def throttle(events_df: DataFrame, keys: Sequence[str], period: timedelta) -> DataFrame:
    """Return the ``keys`` and ``at`` timestamps of the events that pass the rate limit.

    ``at`` is in microseconds and must be unique within a key. A key may have one extra row with
    ``resumes`` set: the last event emitted before these, from which its chain continues.
    """
    period_us = to_micros(period)
    phased_df = events_df.select(
        *keys, "at", "resumes", pmod("at", period_us).alias("phase")
    )
    singleton_cols = [*keys, "resumes", array("at").alias("times")]
    subchains_df = phased_df.select(*singleton_cols)
    if cuts := Cuts.plan(phased_df, keys, ["phase"]):
        banded_df = cuts.assign(phased_df)
        subchains_df = (
            banded_df.filter(IS_HOT)
            .groupBy(*keys, SEGMENT)
            .applyInArrow(
                lambda band: _compute_band_chains(band, keys, period_us),
                subchains_df.schema,
            )
            .unionByName(banded_df.filter(~col(IS_HOT)).select(*singleton_cols))
        )

    def extend_chain(acc: Column, subchain: Column) -> Column:
        last_emitted = try_element_at(acc, lit(-1))
        is_due = last_emitted.isNull() | (subchain[0] >= last_emitted + period_us)
        return when(is_due, concat(acc, subchain)).otherwise(acc)

    sorted_subchains = sort_array(collect_list(struct(~col("resumes"), "times")))[
        "times"
    ]
    chains_df = subchains_df.groupBy(*keys).agg(
        aggregate(sorted_subchains, array().cast("array<bigint>"), extend_chain).alias(
            "passed"
        )
    )
    return chains_df.select(*keys, explode("passed").alias("at"))


def _compute_band_chains(
    band: pa.Table, keys: Sequence[str], period_us: int
) -> pa.Table:
    """For each entry point, return the timestamps emitted until the chain leaves the band."""
    band = band.sort_by("at")
    times = band["at"].to_numpy()
    cycle = times // period_us
    next_idx = np.minimum(np.searchsorted(times, times + period_us), len(times) - 1)
    stays_in_band = (times[next_idx] >= times + period_us) & (
        cycle[next_idx] == cycle + 1
    )
    is_first_in_cycle = np.diff(cycle, prepend=cycle[0] - 1) > 0
    entry_indices = np.flatnonzero(is_first_in_cycle | band["resumes"].to_numpy())
    subchains = []
    for entry_idx in entry_indices:
        chain_indices = [entry_idx]
        while stays_in_band[chain_indices[-1]]:
            chain_indices.append(next_idx[chain_indices[-1]])
        subchains.append(times[chain_indices])
    return (
        band.select([*keys, "resumes"])
        .take(entry_indices)
        .append_column("times", pa.array(subchains))
    )
