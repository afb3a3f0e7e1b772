"""Tests for streaming jobs: text input, late data, drain and follow modes, recovery and topics."""

from __future__ import annotations

import os
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.building import frame, collect_sorted_rows
from tillstream.ads.jobs import ad_clicks
from tillstream.cli import build_parser, main
from tillstream.functions.time import HOUR, MINUTE, SECOND
from tillstream.ingest.loading import load_access_log, load_feeds
from tillstream.ingest.publishing import publish_lines
from tillstream.items.jobs import hot_items, hot_items_sql
from tillstream.logins.jobs import login_pairs
from tillstream.orders.jobs import order_status, order_timeouts
from tillstream.payments.jobs import match_payments, reconcile_payments
from tillstream.payments.matching import find_matching_pairs
from tillstream.sources.tables import SCHEMAS
from tillstream.sources.topics import (
    KafkaTopic,
    build_client_options,
    encode_records,
    from_kafka,
    parse_records,
    to_kafka,
)
from tillstream.streaming.inputs import (
    read_feed_stream,
    read_line_stream,
    filter_well_formed,
)
from tillstream.streaming.output import Output
from tillstream.streaming.runner import DRAIN, Run, StreamJob, run_batches
from tillstream.traffic.jobs import bitmap_visitors, estimated_visitors, page_views

TEXT_RUN = Run(input_format="text")
TEXT_DRAIN_RUN = Run(input_format="text", drain=True)


class InputFolder:
    """An input directory that receives text files with increasing modification times."""

    def __init__(self, folder: Path):
        folder.mkdir(parents=True)
        self.path = str(folder)
        self._folder = folder
        self._files = 0

    def deliver(self, *lines: str) -> str:
        self._files += 1
        temp_file = self._folder / ".draft"
        temp_file.write_text("".join(f"{line}\n" for line in lines))
        os.utime(temp_file, (time.time() + self._files,) * 2)
        temp_file.rename(self._folder / f"{self._files}.csv")
        return self.path


@pytest.fixture
def inbox(tmp_path):
    return InputFolder(tmp_path / "in")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


def test_text_lines_are_numbered_in_file_order_across_splits_and_runs(
    spark, inbox, output
):
    inbox.deliver(*map(str, range(3_000)))
    inbox.deliver("3000", "3001")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    publish_lines(session, inbox.path, output, run=TEXT_RUN)
    tables = publish_lines(session, inbox.deliver("3002"), output, run=TEXT_RUN)
    records = collect_sorted_rows(tables.read("records"), "seq", "payload")
    assert records == [(seq, str(seq).encode()) for seq in range(3_003)]


def test_text_file_feed_is_inferred_from_directory(spark, tmp_path, output):
    InputFolder(tmp_path / "feeds" / "receipt").deliver("t1,card,5", "t2,card")
    InputFolder(tmp_path / "feeds" / "refund").deliver("t1,card,5")
    tables = load_feeds(spark, str(tmp_path / "feeds"), output, run=TEXT_RUN)
    assert collect_sorted_rows(
        tables.read("receipt"), "tx_id", "pay_channel", "ts"
    ) == [("t1", "card", 5)]
    assert collect_sorted_rows(
        tables.read("quarantine"), "feed", "file_name", "reason"
    ) == [
        ("receipt", "receipt/1.csv", "too_few_fields"),
        ("refund", "refund/1.csv", "unknown_feed"),
    ]


def test_strict_run_fails_on_malformed_line_and_resumes_in_permissive_mode(
    spark, inbox, output
):
    inbox.deliver("1,a,fail,0", "one,a,fail,1")
    with pytest.raises(
        StreamingQueryException, match=r"malformed input \(bad_id\): one,a,fail,1"
    ):
        login_pairs(
            spark, inbox.path, output, run=Run(input_format="text", strict=True)
        )
    assert (
        login_pairs(spark, inbox.path, output, run=TEXT_RUN).read("quarantine").count()
        == 1
    )


def test_access_log_load_uses_given_time_zone_and_is_idempotent(spark, inbox, output):
    # Synthetic request from an IP address reserved for documentation.
    inbox.deliver("192.0.2.1 - - 01/01/1970:09:00:00 +0000 GET /")
    for _ in range(2):
        tables = load_access_log(
            spark, f"{inbox.path}/1.csv", output, zone="+08:00", run=TEXT_RUN
        )
    assert collect_sorted_rows(tables.read("requests"), "ts", "url") == [(3_600, "/")]


def test_hourly_window_is_emitted_only_after_watermark_delay(spark, inbox, output):
    def run_page_views(*timestamps: int, run: Run = TEXT_RUN) -> list[tuple]:
        inbox.deliver(*[f"1,1,1,pv,{ts}" for ts in timestamps])
        tables = page_views(spark, inbox.path, output, disorder=MINUTE, run=run)
        return collect_sorted_rows(tables.read("page_views"))

    assert run_page_views(0, 3_659) == []
    assert run_page_views(3_599, 3_660) == [(3_600, 2)]
    assert run_page_views(5, run=TEXT_DRAIN_RUN) == [(3_600, 2), (7_200, 2)]
    late = collect_sorted_rows(
        Output(spark, output).read("late"), "ts", "clock", "dropped"
    )
    assert late == [(5, 3_660, True), (3_599, 3_659, False)]


def test_bitmap_counts_update_before_window_closes_and_never_decrease(
    spark, inbox, output
):
    def run_bitmap_visitors(*lines: str) -> list[tuple]:
        tables = bitmap_visitors(spark, inbox.deliver(*lines), output, run=TEXT_RUN)
        return collect_sorted_rows(tables.read("visitors"))

    assert run_bitmap_visitors("1,1,1,pv,0") == [(3_600, 1)]
    assert run_bitmap_visitors("1,1,1,pv,5", "2,1,1,pv,6", "2,1,1,pv,3600") == [
        (3_600, 2),
        (7_200, 1),
    ]
    assert run_bitmap_visitors("3,1,1,pv,7") == [(3_600, 2), (7_200, 1)]
    assert collect_sorted_rows(Output(spark, output).read("late"), "user_id") == [(3,)]


def test_visitor_estimate_includes_very_late_views_after_restart(
    spark, tmp_path, output
):
    source = str(tmp_path / "events")
    for views in ([(1, 0), (1, 10**6)], [(1, 5), (2, 6)]):
        rows = [(0, user, 1, 1, "pv", ts) for user, ts in views]
        frame(spark, SCHEMAS["behavior_events"], rows).write.parquet(
            source, mode="append"
        )
        tables = estimated_visitors(spark, source, output)
    assert collect_sorted_rows(tables.read("visitors"), "pv", "uv_estimate") == [
        (1, 1),
        (3, 2),
    ]


def test_out_of_order_success_breaks_pair_and_late_failure_forms_pair(
    spark, inbox, output
):
    inbox.deliver(
        "1,a,fail,18", "1,a,fail,19", "2,a,fail,21", "2,a,fail,22", "3,a,fail,19"
    )
    login_pairs(spark, inbox.deliver("4,a,fail,23"), output, run=TEXT_RUN)
    inbox.deliver("1,a,success,18", "2,a,success,21", "3,a,fail,18")
    tables = login_pairs(spark, inbox.path, output, run=TEXT_DRAIN_RUN)
    assert collect_sorted_rows(tables.read("warnings"), "user_id") == [(1,), (3,)]
    assert collect_sorted_rows(tables.read("late"), "user_id", "dropped") == [
        (1, False),
        (3, False),
    ]


def test_click_over_cap_triggers_warning_even_when_two_hours_late(spark, inbox, output):
    ad_clicks(
        spark,
        inbox.deliver(*["1,1,north,x,9000"] * 100, "2,1,x,x,9001"),
        output,
        run=TEXT_RUN,
    )
    tables = ad_clicks(spark, inbox.deliver("1,1,north,x,1800"), output, run=TEXT_RUN)
    assert collect_sorted_rows(tables.read("warnings"), "user_id", "ts") == [(1, 1_800)]
    assert collect_sorted_rows(tables.read("late"), "open_windows", "dropped") == [
        (0, True)
    ]


def test_late_order_event_opens_new_case_after_previous_case_closes(
    spark, inbox, output
):
    order_status(
        spark,
        inbox.deliver("1,create,,0", "1,pay,a,5", "2,cancel,,9"),
        output,
        run=TEXT_RUN,
    )
    tables = order_status(spark, inbox.deliver("1,pay,a,5"), output, run=TEXT_DRAIN_RUN)
    assert collect_sorted_rows(tables.read("paid"), "first_seq", "pay_ts") == [(0, 5)]
    assert collect_sorted_rows(tables.read("irregular"), "first_seq", "status") == [
        (3, "pay_without_create")
    ]


@pytest.mark.parametrize("job", [match_payments, reconcile_payments])
def test_match_is_emitted_once_when_both_sides_have_arrived(
    spark, inbox, tmp_path, output, job
):
    receipts = InputFolder(tmp_path / "receipts")
    for feed, line, expected_matches in [
        (inbox, "1,pay,a,100", 0),
        (receipts, "a,card,101", 1),
    ]:
        feed.deliver(line)
        tables = job(
            spark, inbox.path, output, receipt_source=receipts.path, run=TEXT_RUN
        )
        assert tables.read("matched").count() == expected_matches
    job(
        spark,
        inbox.deliver("2,pay,b,500"),
        output,
        receipt_source=receipts.path,
        run=TEXT_RUN,
    )
    assert collect_sorted_rows(tables.read("matched"), "pay_ts", "receipt_ts") == [
        (100, 101)
    ]
    assert collect_sorted_rows(
        tables.versions("waiting_payments"), "batch", "tx_id"
    ) == [(0, "a"), (2, "b")]


def test_reconciliation_accepts_late_rows_without_retracting_output(
    spark, inbox, tmp_path, output
):
    receipts = InputFolder(tmp_path / "receipts")
    inbox.deliver("1,pay,a,94", "2,pay,b,97", "3,create,,100")
    for lines in (["z,card,100"], ["a,card,95", "b,card,98", "c,card,7"]):
        source = receipts.deliver(*lines)
        tables = reconcile_payments(
            spark, inbox.path, output, receipt_source=source, run=TEXT_RUN
        )
    assert collect_sorted_rows(tables.read("matched"), "tx_id") == [("a",), ("b",)]
    assert collect_sorted_rows(tables.read("unmatched_payments"), "tx_id") == [("a",)]
    assert collect_sorted_rows(tables.read("unmatched_receipts"), "tx_id") == [("c",)]


def test_late_click_is_counted_only_in_open_windows(spark, inbox, output):
    window_options = {"window": 20 * SECOND, "slide": 5 * SECOND}
    ad_clicks(
        spark, inbox.deliver("1,1,north,x,12"), output, **window_options, run=TEXT_RUN
    )
    inbox.deliver("2,1,south,x,1")
    tables = ad_clicks(spark, inbox.path, output, **window_options, run=TEXT_DRAIN_RUN)
    south_counts = tables.read("counts").filter("province = 'south'")
    assert collect_sorted_rows(south_counts, "window_end") == [(15,), (20,)]
    assert collect_sorted_rows(tables.read("late"), "user_id") == [(2,)]


def test_unmatched_payment_waits_for_watermark_of_slower_feed(
    spark, inbox, tmp_path, output
):
    receipts = InputFolder(tmp_path / "receipts")
    inbox.deliver("1,pay,a,100", "2,pay,b,100", "3,create,,900")
    for lines, expected_unmatched in [(["a,card,101"], []), (["c,card,106"], [("b",)])]:
        source = receipts.deliver(*lines)
        tables = reconcile_payments(
            spark, inbox.path, output, receipt_source=source, run=TEXT_RUN
        )
        assert (
            collect_sorted_rows(tables.read("unmatched_payments"), "tx_id")
            == expected_unmatched
        )
    assert collect_sorted_rows(tables.read("matched"), "tx_id") == [("a",)]


def test_payment_at_unix_epoch_is_matched(spark, inbox, tmp_path, output):
    receipts = InputFolder(tmp_path / "receipts").deliver("a,card,0")
    inbox.deliver("1,pay,a,0")
    tables = match_payments(
        spark, inbox.path, output, receipt_source=receipts, run=TEXT_DRAIN_RUN
    )
    assert collect_sorted_rows(
        tables.read("matched"), "tx_id", "pay_ts", "receipt_ts"
    ) == [("a", 0, 0)]


def test_watermarked_stream_join_evicts_expired_state(spark, inbox, tmp_path, output):
    receipts = InputFolder(tmp_path / "receipts").deliver("b,card,900")
    inbox.deliver("1,pay,a,10", "2,pay,b,900")
    streams = [
        filter_well_formed(
            read_feed_stream(spark, source, feed, TEXT_RUN)
        ).withWatermark("ts", "1 second")
        for feed, source in [("order", inbox.path), ("receipt", receipts)]
    ]
    job = StreamJob(spark, output, TEXT_RUN)
    job.write("matched", find_matching_pairs(*streams))
    assert collect_sorted_rows(job.run().read("matched"), "tx_id") == [("b",)]
    state = spark.read.load(
        f"{output}/_checkpoint/matched", "statestore", joinSide="left"
    )
    assert collect_sorted_rows(state, "value.tx_id") == [("b",)]


def test_new_file_with_old_modification_time_is_not_skipped(spark, inbox, output):
    publish_lines(spark, inbox.deliver("new"), output, run=TEXT_RUN)
    os.utime(f"{inbox.deliver('old')}/2.csv", (1, 1))
    assert (
        publish_lines(spark, inbox.path, output, run=TEXT_RUN).read("records").count()
        == 2
    )


def test_input_after_drain_is_late(spark, inbox, output):
    order_timeouts(spark, inbox.deliver("1,create,,0"), output, run=TEXT_DRAIN_RUN)
    tables = order_timeouts(spark, inbox.deliver("1,pay,a,5"), output, run=TEXT_RUN)
    assert [tables.read(name).count() for name in ("timed_out", "paid", "late")] == [
        1,
        0,
        1,
    ]


def test_job_rejects_output_directory_of_other_job_or_incompatible_parameters(
    spark, inbox, output
):
    page_views(spark, inbox.path, output, run=TEXT_RUN)
    page_views(spark, inbox.path, output, disorder=MINUTE, run=TEXT_RUN)
    with pytest.raises(ValueError, match="belongs to"):
        page_views(spark, inbox.path, output, window=MINUTE, run=TEXT_RUN)
    with pytest.raises(ValueError, match="belongs to"):
        bitmap_visitors(spark, inbox.path, output, run=TEXT_RUN)


def test_partially_failed_batch_is_retried_without_duplicates(spark, inbox, output):
    def fail_second_write(batch):
        batch.append("first", batch.rows).result()
        batch.append("second", batch.rows.filter("raise_error('disk full') IS NULL"))

    def write_both_tables(batch):
        batch.append("first", batch.rows)
        batch.append("second", batch.rows)

    lines = read_line_stream(spark, inbox.deliver("a", "b"), "order", TEXT_RUN)
    with pytest.raises(StreamingQueryException, match="disk full"):
        run_batches(lines, fail_second_write, output, TEXT_RUN)
    tables = run_batches(lines, write_both_tables, output, TEXT_RUN)
    for name in ("first", "second"):
        assert collect_sorted_rows(tables.read(name), "line") == [("a",), ("b",)]


def test_follow_mode_processes_new_files_as_they_arrive(spark, inbox, output):
    tables = Output(spark, output)
    run = Run(follow=SECOND / 10, input_format="text")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(publish_lines, spark, inbox.path, output, run=run)
        try:
            for expected_batches in (1, 2):
                inbox.deliver("line")
                deadline = time.monotonic() + 120
                while tables.batch_count("records") < expected_batches:
                    assert not future.done() and time.monotonic() < deadline
                    time.sleep(0.1)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert future.result().read("records").count() == 2


def test_consumer_starting_from_latest_offsets_ranks_only_new_records(
    spark, inbox, tmp_path
):
    publisher_dir = str(tmp_path / "publisher")
    consumer_dir = str(tmp_path / "consumer")
    topic = f"{publisher_dir}/records"
    options = {"slide": HOUR, "from_latest": True}
    publish_lines(
        spark, inbox.deliver("1,8,1,pv,0", "1,8,1,pv,1"), publisher_dir, run=TEXT_RUN
    )
    hot_items(spark, topic, consumer_dir, **options)
    publish_lines(
        spark, inbox.deliver("1,9,1,pv,2", "broken"), publisher_dir, run=TEXT_RUN
    )
    tables = hot_items(spark, topic, consumer_dir, **options, run=DRAIN)
    assert collect_sorted_rows(tables.read("ranking")) == [(3_600, 1, 9, 1)]
    assert collect_sorted_rows(tables.read("counts")) == [(3_600, 9, 1)]
    assert collect_sorted_rows(tables.read("quarantine"), "payload") == [(b"broken",)]


def test_records_round_trip_through_kafka_schema(spark):
    lines = frame(spark, "seq bigint, line string", [(1, "7,8,9,看,60")])
    produced = to_kafka(encode_records(lines, "hotitems", 4))
    assert collect_sorted_rows(produced) == [("hotitems", None, "7,8,9,看,60".encode())]
    consumed = produced.selectExpr(
        "*", "3 AS partition", "5L AS offset", "now() AS timestamp"
    )
    parsed = parse_records(from_kafka(consumed), "behavior").drop(
        "append_ts", "payload"
    )
    assert collect_sorted_rows(parsed) == [(3, 5, None, 7, 8, 9, "看", 60)]


def test_kafka_url_parsing():
    assert KafkaTopic.at("/topics/hotitems") is None
    assert KafkaTopic.at("kafka://a:9092,b:9092/hotitems").consumer_options(
        True, "ranking"
    ) == {
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "subscribe": "hotitems",
        "startingOffsets": "latest",
        "kafka.group.id": "ranking",
    }
    with pytest.raises(ValueError, match="servers/topic"):
        KafkaTopic.at("kafka://a:9092")


def test_kafka_properties_file_applies_to_consumer_and_producer(tmp_path):
    (path := tmp_path / "client.properties").write_text(
        "# note\nsecurity.protocol = SSL\na=b=c\n"
    )
    args = build_parser().parse_args(
        ["hot-items", "in", "out", "--kafka-properties", str(path)]
    )
    expected = {
        "kafka.security.protocol": "SSL",
        "kafka.a": "b=c",
        "kafka.bootstrap.servers": "s",
    }
    consumer_options = KafkaTopic("s", "topic").consumer_options(
        False, None, args.kafka_properties
    )
    assert build_client_options("s", args.kafka_properties) == expected
    assert expected.items() <= consumer_options.items()


def test_events_can_be_queried_in_sql(spark, inbox, output):
    hot_items_sql(
        spark,
        inbox.deliver("1,8,1,pv,0", "2,8,1,buy,1"),
        output,
        view="seen",
        run=TEXT_RUN,
    )
    assert collect_sorted_rows(
        spark.sql("SELECT user_id FROM seen WHERE behavior = 'buy'")
    ) == [(2,)]


def test_cli_runs_job_and_shows_output_table(spark, inbox, output, capsys):
    inbox.deliver("1,create,,0", "1,pay,a,60")
    options = ["--timeout", "1m", "--input-format", "text", "--drain"]
    main(["order-timeouts", inbox.path, output, *options], spark)
    main(["show", output, "timed_out"], spark)
    assert "timeout:+60000" in capsys.readouterr().out


def test_cli_writes_query_result(spark, odd_folder, output):
    main(["query", "topic_offset_audit", odd_folder, "--output", output], spark)
    assert collect_sorted_rows(spark.read.parquet(output), "topic_partition") == [
        (0,),
        (1,),
        (5,),
    ]


def test_cli_partitions_capped_clicks_by_outcome(spark, odd_folder, output):
    main(["query", "capped_ad_clicks", odd_folder, "--output", output], spark)
    assert collect_sorted_rows(
        spark.read.parquet(f"{output}/outcome=kept"), "click_no"
    )[-1] == (100,)
    assert collect_sorted_rows(
        spark.read.parquet(f"{output}/outcome=dropped"), "click_no"
    )[0] == (101,)


@pytest.mark.parametrize("options", [["--window", "5"], ["--follow", "5s", "--drain"]])
def test_cli_rejects_invalid_options(options):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["page-views", "in", "out", *options])
