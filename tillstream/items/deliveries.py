"""Item tables that are updated incrementally as new behavior files arrive."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_list,
    concat,
    count_distinct,
    count_if,
    explode,
    get,
    isnull,
    lit,
    posexplode,
    row_number,
    sequence,
    sort_array,
    stack,
    struct,
    when,
)

from tillstream.functions.events import has, is_purchase, is_item_view
from tillstream.functions.time import utc_date
from tillstream.items.rankings import LAST_HOUR, TOP_ITEMS, item_views
from tillstream.operators.folds import with_state_before
from tillstream.operators.ranking import top_n
from tillstream.operators.windows import SlidingWindows
from tillstream.plans.lineage import materialize
from tillstream.sources.feeds import parse_feed_lines
from tillstream.streaming.batch import MicroBatch
from tillstream.streaming.deliveries import open_file_source, process_new_files
from tillstream.streaming.inputs import malformed, apply_malformed_policy
from tillstream.streaming.output import Output
from tillstream.streaming.resuming import resumable
from tillstream.streaming.runner import CATCH_UP

ITEM_DAY_KEYS = ("event_day", "item_id")


@resumable()
def update_item_days(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    batches: int = 1,
    input_format: str = "parquet",
) -> Output:
    """Merge new behavior files into a daily table of item views, unique visitors and purchases.

    Writes ``item_days`` and ``quarantine``. Distinct visitor counts are not additive across files,
    so ``activity`` stores per-user counts. Only the items and days in a batch are upserted.
    """

    def process_batch(batch: MicroBatch) -> None:
        events = _parse_valid_events(batch).filter(is_item_view() | is_purchase())
        user_counts = events.groupBy(
            utc_date("ts").alias("event_day"), "item_id", "user_id"
        ).agg(
            count_if(is_item_view()).alias("views"),
            count_if(is_purchase()).alias("purchases"),
        )
        new_activity = batch.append(
            "activity", user_counts, period="event_day"
        ).result()
        totals = (
            batch.with_earlier("activity", new_activity, ITEM_DAY_KEYS)
            .groupBy(*ITEM_DAY_KEYS)
            .agg(
                F.sum("views").alias("pv"),
                count_distinct(when(col("views") > 0, col("user_id"))).alias("uv"),
                F.sum("purchases").alias("buys"),
            )
        )
        batch.upsert("item_days", totals, ITEM_DAY_KEYS, period="event_day")

    file_source = open_file_source(spark, source, input_format, "behavior")
    return process_new_files(file_source, process_batch, output, batches)


@resumable("window", "slide", "top")
def update_ranking_changelog(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    window: timedelta = LAST_HOUR.size,
    slide: timedelta = LAST_HOUR.slide,
    top: int = TOP_ITEMS,
    input_format: str = "parquet",
) -> Output:
    """Append the item ranking's additions and retractions for each new behavior file.

    Files are applied in name order, and late events are counted. Writes ``changelog`` and
    ``quarantine``, and stores the accumulated view counts in ``spans``.
    """
    windows = SlidingWindows(window, slide)
    day = utc_date(windows.end_of(col("first_window")))

    def process_batch(batch: MicroBatch) -> None:
        spans = windows.spans(
            item_views(_parse_valid_events(batch)), ["file_name", "item_id"]
        )
        spans = batch.append(
            "spans", spans.withColumn("day", day), period="day"
        ).result()
        overlapping = sequence(
            col("first_window") - windows.per_event + 1, "last_window"
        )
        starts = spans.select(overlapping.alias("starts")).distinct()
        lookup_keys = starts.select(explode("starts").alias("first_window")).withColumn(
            "day", day
        )
        prior_spans = batch.earlier("spans", lookup_keys, ["first_window"])
        if prior_spans is not None:
            spans = spans.unionByName(
                prior_spans.drop("file_name"), allowMissingColumns=True
            )
        batch.append(
            "changelog", compute_ranking_changes(spans.drop("day"), windows, top)
        )

    file_source = open_file_source(spark, source, input_format, "behavior")
    return process_new_files(file_source, process_batch, output)


def compute_ranking_changes(
    spans: DataFrame, windows: SlidingWindows, top: int
) -> DataFrame:
    """Compute each file's ranking changes from spans keyed by ``file_name`` and ``item_id``.

    Spans with a null file name form the initial state. Counts only increase, so only the top N of
    the items a file updates can move up the ranking, and the rest are pruned.
    """
    file_counts = windows.expand(windows.stretches(spans, ["file_name", "item_id"]))
    cumulative_window = Window.partitionBy("window_end", "item_id").orderBy("file_name")
    running_totals = file_counts.withColumn("cnt", F.sum("cnt").over(cumulative_window))
    entry = struct((-col("cnt")).alias("minus_cnt"), "item_id")
    steps = (
        top_n(running_totals, ["window_end", "file_name"], "item_id", top)
        .groupBy("window_end", "file_name")
        .agg(collect_list(entry).alias("step"))
    )
    position = (
        row_number().over(Window.partitionBy("window_end").orderBy("file_name")) - 1
    )
    indexed_steps = materialize(steps.withColumn("position", position))
    top_n_fold = _TopNRanking(top)
    rankings = with_state_before(indexed_steps, ["window_end"], top_n_fold)
    after = top_n_fold.apply(col("state"), col("step"))
    return _diff_rankings(rankings.filter(has("file_name")), col("state"), after)


def _diff_rankings(rankings: DataFrame, before: Column, after: Column) -> DataFrame:
    """Emit retract and add rows for each rank at which two ranking arrays differ."""
    exploded = rankings.select("*", posexplode(after).alias("index", "new"))
    changes = stack(lit(2), lit(False), "old", lit(True), "new").alias(
        "is_add", "entry"
    )
    return (
        exploded.withColumn("old", get(before, "index"))
        .filter(~col("old").eqNullSafe(col("new")))
        .select("file_name", "window_end", "index", changes)
        .filter(has("entry"))
        .select(
            "file_name",
            "is_add",
            "window_end",
            (col("index") + 1).cast("bigint").alias("rn"),
            "entry.item_id",
            (-col("entry.minus_cnt")).alias("cnt"),
        )
    )


@dataclass(frozen=True)
class _TopNRanking:
    """A fold that merges updated item counts into a top-N ranking stored as a sorted array."""

    top: int

    def start(self) -> Column:
        return array().cast("array<struct<minus_cnt: bigint, item_id: bigint>>")

    def apply(self, state: Column, step: Column) -> Column:
        unchanged = F.filter(
            state, lambda x: ~array_contains(step["item_id"], x["item_id"])
        )
        return F.slice(sort_array(concat(unchanged, step)), 1, self.top)

    def combine(self, first: Column, second: Column) -> Column:
        return self.apply(first, second)


def _parse_valid_events(batch: MicroBatch) -> DataFrame:
    parsed = batch.cache(
        apply_malformed_policy(
            parse_feed_lines(batch.rows, "behavior"), "line", CATCH_UP
        )
    )
    batch.append("quarantine", malformed(parsed)).result()
    return parsed.filter(isnull("reason"))
