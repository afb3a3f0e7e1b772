"""Streaming job that queues purchases by recently flagged accounts for review."""

from __future__ import annotations

from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, stack, when

from tillstream.ads.cap import DEFAULT_CAP, ClickCap, warnings
from tillstream.ads.jobs import number_clicks_incrementally
from tillstream.functions.events import has, is_purchase
from tillstream.functions.text import equals
from tillstream.functions.time import DAY, ZERO_DURATION, shift_timestamp, utc_date
from tillstream.logins import rules
from tillstream.logins.jobs import find_finalized_streaks
from tillstream.operators.timeline import Timeline, count_before, max_before
from tillstream.streaming.batch import MicroBatch
from tillstream.streaming.inputs import read_feed_stream
from tillstream.streaming.late_lines import ingest_lines
from tillstream.streaming.output import Output
from tillstream.streaming.resuming import resumable
from tillstream.streaming.runner import CATCH_UP, Run, run_batches

FLAG_KINDS = ("click", "login")


@resumable("memory", "max_clicks", "zone", "failures", "within")
def risky_purchases(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    click_source: str | None = None,
    login_source: str | None = None,
    memory: timedelta = DAY,
    max_clicks: int = DEFAULT_CAP.max_clicks,
    zone: str = DEFAULT_CAP.zone,
    failures: int = rules.STREAK_FAILURES,
    within: timedelta = rules.STREAK_TIME_LIMIT,
    disorder: timedelta = ZERO_DURATION,
    run: Run = CATCH_UP,
) -> Output:
    """Queue purchases by accounts with a click or login warning in the ``memory`` lookback window.

    Writes ``review_queue``, ``warnings``, ``late`` and ``quarantine``. A purchase is evaluated once
    the watermark of all three feeds has passed it, or immediately if it arrives late. Text input
    requires a separate source for each feed.
    """
    sources = {"behavior": source, "ad_click": click_source, "login": login_source}
    if run.input_format == "text" and None in sources.values():
        raise ValueError("text input needs a separate click_source and login_source")
    cap = ClickCap(max_clicks, zone)
    streak_rule = partial(rules.failure_streaks, failures=failures, within=within)

    def process_batch(batch: MicroBatch) -> None:
        is_relevant = ~equals("feed", "behavior") | is_purchase()
        progress, events = ingest_lines(
            batch, list(sources), disorder, reads=is_relevant
        )
        is_login = equals("feed", "login")
        ready_events = progress.in_order("held_events", events.filter(~is_login))
        click_warnings = warnings(
            number_clicks_incrementally(batch, ready_events.filter(has("ad_id")), cap),
            cap,
        )
        logins = events.filter(is_login).select("seq", "user_id", "event_type", "ts")
        streaks = find_finalized_streaks(progress, logins, streak_rule, within)
        new_warnings = click_warnings.selectExpr(
            "user_id", "ts", "'click' AS kind"
        ).union(streaks.selectExpr("user_id", "last_fail_ts", "'login'"))
        all_warnings = batch.append(
            "warnings", new_warnings.withColumn("day", utc_date("ts")), "day"
        ).result()

        purchases = ready_events.filter(is_purchase()).select(
            "seq", "user_id", "item_id", "ts"
        )
        lookback_days = explode(
            sequence(utc_date(shift_timestamp("ts", -memory)), utc_date("ts"))
        )
        prior_warnings = batch.earlier(
            "warnings", purchases.withColumn("day", lookback_days), ["user_id"]
        )
        all_warnings = (
            all_warnings
            if prior_warnings is None
            else batch.cache(all_warnings.unionByName(prior_warnings))
        )
        batch.append(
            "review_queue", find_flagged_purchases(purchases, all_warnings, memory)
        )

    streams = [
        read_feed_stream(spark, path or source, feed, run)
        for feed, path in sources.items()
    ]
    combined_stream = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), streams
    )
    return run_batches(combined_stream, process_batch, output, run)


def find_flagged_purchases(
    purchases: DataFrame, flags: DataFrame, lookback: timedelta
) -> DataFrame:
    """Return purchases whose user has ``flags`` in the ``lookback`` window, counted by ``kind``.

    Avoids a range join by subtracting the running counts at the window's start from those at its
    end. Both bounds are inclusive.
    """
    window_bounds = stack(
        lit(2), shift_timestamp("ts", -lookback), lit(-1), "ts", lit(1)
    ).alias("at", "side")
    boundary_rows = purchases.select("*", window_bounds)
    flag_rows = flags.selectExpr("user_id", "ts AS at", "0 AS side", "kind")
    combined = boundary_rows.unionByName(flag_rows, allowMissingColumns=True)
    running_counts = Timeline(combined, ["user_id"], ["at", "side", "seq"]).scan(
        latest=max_before(when(has("kind"), col("at"))),
        **{kind: count_before(equals("kind", kind)) for kind in FLAG_KINDS},
    )
    warning_counts = [
        F.sum(col("side") * col(kind)).alias(f"{kind}_warnings") for kind in FLAG_KINDS
    ]
    return (
        running_counts.filter(col("side") != 0)
        .groupBy(purchases.columns)
        .agg(*warning_counts, F.max("latest").alias("last_warning_ts"))
        .filter(col("last_warning_ts") >= shift_timestamp("ts", -lookback))
    )
