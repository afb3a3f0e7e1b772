"""Streaming jobs over typed behavior events that accept arbitrarily late data.

Without a watermark, streaming state would grow into a second copy of the data. These jobs instead
merge each micro-batch into their output tables, reading only the date partitions that the batch
can affect and rewriting only the rows that change.
"""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, explode, sequence, unix_date

from tillstream.functions.events import has
from tillstream.functions.text import equals
from tillstream.functions.time import (
    DAY,
    ZERO_DURATION,
    to_micros,
    shift_timestamp,
    utc_date,
)
from tillstream.operators.joins import salted_lookup_join
from tillstream.shoppers.journeys import (
    CART_TIMEOUT,
    USER_ITEM_KEYS,
    cart_events,
    compute_cart_outcomes,
)
from tillstream.shoppers.sessions import (
    SESSION_GAP,
    build_partial_sessions,
    merge_sessions,
    find_affected_periods,
    storage_period,
)
from tillstream.sources.feeds import FEED_FIELDS
from tillstream.streaming.batch import MicroBatch
from tillstream.streaming.event_time import WatermarkProgress
from tillstream.streaming.inputs import read_table_stream
from tillstream.streaming.output import Output
from tillstream.streaming.resuming import resumable
from tillstream.streaming.runner import CATCH_UP, Run, run_batches

CART_DAY_KEYS = (*USER_ITEM_KEYS, "day")


@resumable()
def deduplicate(
    spark: SparkSession, source: str, output: str, *, run: Run = CATCH_UP
) -> Output:
    """Deduplicate behavior events on all columns except ``seq``.

    Appends each distinct event to ``events``, partitioned by ``event_day``. Rows with a null
    timestamp go to ``untimed``.
    """
    dedup_keys = FEED_FIELDS["behavior"]

    def process_batch(batch: MicroBatch) -> None:
        batch.append("untimed", batch.rows.filter(~has("ts")))
        events = batch.rows.filter(has("ts")).select(*dedup_keys).distinct()
        dated_events = events.withColumn("event_day", utc_date("ts"))
        batch.append_new("events", dated_events, dedup_keys, period="event_day")

    return run_batches(
        read_table_stream(spark, source, "behavior_events"), process_batch, output, run
    )


@resumable("pause")
def user_sessions(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    pause: timedelta = SESSION_GAP,
    run: Run = CATCH_UP,
) -> Output:
    """Sessionize each user's events, splitting on inactivity gaps longer than ``pause``.

    Upserts ``sessions``, including open sessions. A late event may extend a session or merge two.
    """

    def process_batch(batch: MicroBatch) -> None:
        partial_sessions = build_partial_sessions(batch.rows, pause)
        existing = None
        if batch.number > 0:
            partial_sessions = batch.cache(partial_sessions)
            partition_filter = col("period").isin(
                find_affected_periods(partial_sessions, pause)
            )
            existing = batch.cache(
                batch.earlier(
                    "sessions", partial_sessions, ["user_id"], partition_filter
                )
            )
            partial_sessions = partial_sessions.unionByName(existing.drop("period"))
        merged = merge_sessions(partial_sessions, pause).withColumn(
            "period", storage_period()
        )
        batch.replace(
            "sessions", existing, merged, ["user_id", "first_ts"], period="period"
        )

    events = read_table_stream(spark, source, "behavior_events")
    return run_batches(
        events.select("user_id", "behavior", "ts"), process_batch, output, run
    )


@resumable("timeout")
def cart_abandonment(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    timeout: timedelta = CART_TIMEOUT,
    run: Run = CATCH_UP,
) -> Output:
    """Classify each add-to-cart event as bought within ``timeout`` or abandoned.

    Upserts ``bought`` and ``abandoned``, and stores cart and purchase events in ``cart_events``.
    A cart is reported as abandoned once an event past its deadline is seen. A late-arriving
    purchase moves it to ``bought``.
    """

    def process_batch(batch: MicroBatch) -> None:
        progress = WatermarkProgress.of(batch, batch.rows, disorder=ZERO_DURATION)
        events = cart_events(batch.rows).withColumn("day", utc_date("ts"))
        append_future = batch.append("cart_events", events, period="day")
        affected_keys = None
        if batch.number > 0:
            affected_keys = batch.cache(
                _find_carts_to_evaluate(progress, append_future.result(), timeout)
            )
            last_day = date_add("day", math.ceil(timeout / DAY))
            lookup_keys = affected_keys.withColumn(
                "day", explode(sequence("day", last_day))
            )
            prior_events = batch.earlier("cart_events", lookup_keys, USER_ITEM_KEYS)
            events = batch.cache(append_future.result().unionByName(prior_events))
        carts = compute_cart_outcomes(events, timeout).withColumn(
            "day", utc_date("cart_ts")
        )
        carts = batch.cache(
            carts
            if affected_keys is None
            else salted_lookup_join(carts, affected_keys, CART_DAY_KEYS, "left_semi")
        )
        is_resolved = equals("status", "bought") | progress.has_passed(
            "cart_ts", timeout
        )
        for status in ("bought", "abandoned"):
            updated = carts.filter(is_resolved & equals("status", status))
            existing = (
                None
                if affected_keys is None
                else batch.earlier(status, affected_keys, CART_DAY_KEYS)
            )
            batch.replace(status, existing, updated, ["cart_seq"], period="day")

    events = read_table_stream(spark, source, "behavior_events")
    return run_batches(events.drop("category_id"), process_batch, output, run)


def _find_carts_to_evaluate(
    progress: WatermarkProgress, events: DataFrame, timeout: timedelta
) -> DataFrame:
    """Return the user, item and day keys of carts that ``events`` affect or that just timed out."""
    days = sequence(utc_date(shift_timestamp("ts", -timeout)), "day")
    affected_keys = events.select(*USER_ITEM_KEYS, explode(days).alias("day"))
    watermarks = progress.previous, progress.current
    day_bounds = [
        (watermark - to_micros(timeout)) // to_micros(DAY) for watermark in watermarks
    ]
    prior_events = progress.batch.history("cart_events").filter(
        unix_date("day").between(*day_bounds)
    )
    expired_keys = prior_events.filter(progress.just_passed("ts", timeout)).select(
        *CART_DAY_KEYS
    )
    return affected_keys.union(expired_keys).distinct()
