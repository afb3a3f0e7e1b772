"""Pattern matching over the events of each key, ordered by ``ts``, then ``seq``.

Keys and timestamps must not be null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    element_at,
    explode,
    get,
    isnotnull,
    least,
    lit,
    struct,
    timestamp_micros,
    transform,
    unix_micros,
    when,
)

from tillstream.functions.time import to_micros, shift_timestamp
from tillstream.operators.folds import with_state_before
from tillstream.operators.timeline import Timeline, count_before, min_after
from tillstream.plans.lineage import materialize
from tillstream.plans.skew import KeySlices


def find_streaks(
    events_df: DataFrame,
    keys: Sequence[str],
    condition: Column,
    time_limits: Mapping[int, timedelta],
    slices: KeySlices | None = None,
) -> DataFrame:
    """Find streaks of consecutive events that meet ``condition`` within a time limit.

    ``time_limits`` maps each streak length to an exclusive upper bound on its duration. Streaks
    may overlap, and any non-matching event of the key breaks one. Returns the keys, ``first_seq``,
    ``first_ts``, ``last_ts`` and the length ``cnt``.
    """
    if min(time_limits) < 2:
        raise ValueError(f"a streak has at least two events, got {min(time_limits)}")

    def match_streak(length: int) -> Column:
        first_event = col(f"lag_{length - 1}")
        within_limit = col("ts") < shift_timestamp(
            first_event["ts"], time_limits[length]
        )
        earlier_matches = [col(f"lag_{offset}.matches") for offset in range(1, length)]
        streak = first_event.withField("cnt", lit(length).cast("bigint"))
        return when(reduce(and_, earlier_matches, within_limit), streak)

    flagged_df = events_df.select(*keys, "ts", "seq", condition.alias("matches"))
    return (
        Timeline(flagged_df, keys, slices=slices)
        .lag(["ts", "seq", "matches"], depth=max(time_limits) - 1)
        .filter("matches")
        .withColumn("streak", explode(array(*map(match_streak, time_limits))))
        .filter(isnotnull("streak"))
        .select(
            *keys,
            col("streak.seq").alias("first_seq"),
            col("streak.ts").alias("first_ts"),
            col("ts").alias("last_ts"),
            "streak.cnt",
        )
    )


def match_followed_by(
    events_df: DataFrame,
    keys: Sequence[str],
    is_trigger: Column,
    is_follow_up: Column,
    within: timedelta,
) -> DataFrame:
    """Return each trigger event with its ``deadline`` and ``then_ts``, the next follow-up's time.

    ``then_ts`` is null unless it is strictly before the deadline. Other events may occur in
    between, and several triggers may match the same follow-up.
    """
    relevant_df = events_df.filter(is_trigger | is_follow_up)
    scanned_df = Timeline(relevant_df, keys).scan(
        then_ts=min_after(when(is_follow_up, col("ts")))
    )
    deadline = shift_timestamp("ts", within)
    matched_ts = when(col("then_ts") < deadline, col("then_ts"))
    return scanned_df.filter(is_trigger).withColumns(
        {"then_ts": matched_ts, "deadline": deadline}
    )


def assign_bursts(
    events_df: DataFrame,
    keys: Sequence[str],
    condition: Column,
    duration: timedelta,
    slices: KeySlices | None = None,
) -> DataFrame:
    """Assign each event that meets ``condition`` to a burst.

    A matching event outside an open burst opens a new one, which lasts ``duration``, end inclusive.
    Later matching events join the burst without extending it. A non-matching event in that period
    cancels it, and the next matching event opens a new one. Adds ``run`` and ``opened_ts``, which
    identify the burst within its key, and a ``cancelled`` flag.
    """
    condition = coalesce(condition, lit(False))
    scanned_df = Timeline(events_df, keys, slices=slices).scan(
        position=count_before(condition),
        breaker=min_after(when(~condition, struct("ts", "seq"))),
    )
    fold = _BurstStartFold(to_micros(duration))
    # A run is identified by the next non-matching event. The struct keeps this key non-null.
    runs_df = scanned_df.filter(condition).withColumns(
        {"run": struct("breaker.seq"), "step": fold.event_at(unix_micros("ts"))}
    )
    opened_ts = timestamp_micros(fold.apply(col("state"), col("step")))
    folded_df = with_state_before(materialize(runs_df), [*keys, "run"], fold)
    burst_events_df = folded_df.withColumn("opened_ts", opened_ts)
    is_cancelled = coalesce(
        col("breaker.ts") <= shift_timestamp("opened_ts", duration), lit(False)
    )
    return burst_events_df.select(
        *events_df.columns, "run", "opened_ts", is_cancelled.alias("cancelled")
    )


def aggregate_bursts(
    burst_events_df: DataFrame, keys: Sequence[str], min_events: int
) -> DataFrame:
    """Aggregate the uncancelled bursts from :func:`assign_bursts` with ``min_events`` or more rows.

    The output schema matches that of :func:`find_streaks`.
    """
    return (
        burst_events_df.filter(~col("cancelled"))
        .groupBy(*keys, "run", "opened_ts")
        .agg(
            F.min(when(col("ts") == col("opened_ts"), col("seq"))).alias("first_seq"),
            F.max("ts").alias("last_ts"),
            count("*").alias("cnt"),
        )
        .filter(col("cnt") >= min_events)
        .select(
            *keys, "first_seq", col("opened_ts").alias("first_ts"), "last_ts", "cnt"
        )
    )


def assign_pairing_cases(
    events_df: DataFrame, keys: Sequence[str], side: Column, deadline: Column
) -> DataFrame:
    """Group each key's events into cases that pair events with opposite values of ``side``.

    An event outside an open case opens a new one. The case closes on the first event from the other
    side, or times out at ``deadline`` (inclusive). Further events from the opening side have no
    effect. Adds ``opens`` (whether the event opened its case), the case's ``closed_ts``, and
    ``met`` (whether the case was matched).
    """
    sort_key = struct(unix_micros("ts").alias("time"), "seq")
    scanned_df = Timeline(events_df, keys).scan(
        position=count_before(),
        next_true=min_after(when(side, sort_key)),
        next_false=min_after(when(~side, sort_key)),
    )
    next_opposite = when(side, col("next_false")).otherwise(col("next_true"))
    fold = _CaseCloseFold()
    step = fold.event(
        sort_key, least(next_opposite, fold.end_of(unix_micros(deadline)))
    )
    steps_df = materialize(
        scanned_df.select(*events_df.columns, "position", step.alias("step"))
    )
    opens_case = sort_key > col("state")
    case_end = when(opens_case, col("step")[0]["until"]).otherwise(col("state"))
    return with_state_before(steps_df, keys, fold).select(
        *events_df.columns,
        opens_case.alias("opens"),
        timestamp_micros(case_end["time"]).alias("closed_ts"),
        (case_end != fold.end_of(case_end["time"])).alias("met"),
    )


class _CaseCloseFold:
    """A fold that tracks the end of the latest case, as a time in microseconds and a ``seq``.

    A step is an array of transitions, one per event (``at``) that could be the first in the step to
    open a case. Each holds the end of that case (``until``) and the resulting end of the step's
    last case (``exit``). ``until`` is non-decreasing within a key, so no earlier case ends after
    that of a step's first event. Events with the same ``until`` are represented by the last one.
    """

    def event(self, at: Column, until: Column) -> Column:
        return array(struct(at.alias("at"), until.alias("until"), until.alias("exit")))

    def end_of(self, time: Column) -> Column:
        return struct(time.alias("time"), lit(2**63 - 1).alias("seq"))

    def start(self) -> Column:
        return self.end_of(lit(-(2**63)))

    def apply(self, state: Column, step: Column) -> Column:
        return coalesce(
            get(F.filter(step, lambda transition: transition["at"] > state), 0)["exit"],
            state,
        )

    def combine(self, first: Column, second: Column) -> Column:
        def update_exit(transition: Column) -> Column:
            return transition.withField("exit", self.apply(transition["exit"], second))

        def is_entry_candidate(_: Column, index: Column) -> Column:
            previous = coalesce(get(second, index - 1), element_at(first, -1))
            return previous["at"] <= first[0]["until"]

        def is_not_superseded(transition: Column) -> Column:
            return (transition["until"] != second[0]["until"]) | (
                transition["at"] > first[0]["until"]
            )

        updated_transitions = transform(F.filter(first, is_not_superseded), update_exit)
        return concat(updated_transitions, F.filter(second, is_entry_candidate))


@dataclass(frozen=True)
class _BurstStartFold:
    """A fold that tracks the start time of the latest burst, in microseconds.

    A step summarizes consecutive events as an array of transitions. Each holds an event time that
    could be the first in the step to open a burst (``entry``) and the resulting start time of the
    step's last burst (``exit``).
    """

    duration: int

    def event_at(self, time: Column) -> Column:
        return array(struct(time.alias("entry"), time.alias("exit")))

    def start(self) -> Column:
        return lit(-(2**63))

    def apply(self, state: Column, step: Column) -> Column:
        after_burst = F.filter(
            step, lambda transition: transition["entry"] > state + self.duration
        )
        return coalesce(get(after_burst, 0)["exit"], state)

    def combine(self, first: Column, second: Column) -> Column:
        def update_exit(transition: Column) -> Column:
            return transition.withField("exit", self.apply(transition["exit"], second))

        # Any earlier burst ends by this time, so only the first entry after it is a candidate.
        cutoff = first[0]["entry"] + self.duration
        last_entry = element_at(first, -1)["entry"]

        def is_entry_candidate(transition: Column, index: Column) -> Column:
            previous = coalesce(get(second, index - 1)["entry"], last_entry)
            return (previous <= cutoff) & (previous < transition["entry"])

        return concat(
            transform(first, update_exit), F.filter(second, is_entry_candidate)
        )
