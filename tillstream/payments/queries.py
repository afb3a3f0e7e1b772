"""Run the reconciliation jobs and reports on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstream.functions.events import is_order_paid
from tillstream.payments import jobs, matching, one_to_one, reports
from tillstream.plans.lineage import new_scratch_path
from tillstream.sources.tables import read_table, table_path, write_table
from tillstream.streaming.runner import DRAIN


def payment_match_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both feeds and return each payment joined to its matching receipts."""
    source = table_path(data_dir, "feed_lines")
    output = new_scratch_path(spark, "payment_matches")
    return jobs.match_payments(spark, source, output, run=DRAIN).read("matched")


def payment_reconcile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both feeds and return the matched pairs and the unmatched rows from both sides."""
    source = table_path(data_dir, "feed_lines")
    output = new_scratch_path(spark, "reconciliation")
    tables = jobs.reconcile_payments(spark, source, output, run=DRAIN)
    unmatched = tables.read("unmatched_payments").union(
        tables.read("unmatched_receipts")
    )
    return tables.read("matched").union(unmatched)


def instant_reconcile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify payments and receipts as matched, unmatched or waiting, in arrival order."""
    source = table_path(data_dir, "feed_lines")
    output = new_scratch_path(spark, "instant_matches")
    tables = jobs.reconcile_instantly(spark, source, output)
    unmatched = tables.read("unmatched_payments").union(
        tables.read("unmatched_receipts")
    )
    return (
        tables.read("matched")
        .union(unmatched)
        .union(tables.read("waiting").drop("hour"))
    )


def payment_reconcile_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matched pairs and unmatched rows among the stored payments and receipts."""
    return matching.reconcile(*_read_payments_and_receipts(spark, data_dir))


def unmatched_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored payments with no matching receipt in the time range, with the reason."""
    return reports.unmatched_payments(*_read_payments_and_receipts(spark, data_dir))


def unmatched_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored receipts with no matching payment in the time range, with the reason."""
    return reports.unmatched_receipts(*_read_payments_and_receipts(spark, data_dir))


def reconcile_by_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match payments and receipts on transaction ID only."""
    return reports.match_by_transaction(*_read_payments_and_receipts(spark, data_dir))


def reconcile_one_to_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile one-to-one to detect duplicate charges and duplicate receipts."""
    return one_to_one.reconcile_one_to_one(
        *_read_payments_and_receipts(spark, data_dir)
    )


def channel_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the receipts matched within the time range, per payment channel and hour."""
    return reports.compute_channel_settlement(
        *_read_payments_and_receipts(spark, data_dir)
    )


def order_receipt_ledger(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the ledger table, which tracks each order from creation to receipt."""
    orders = read_table(spark, data_dir, "order_events")
    ledger = reports.build_order_ledger(
        orders, read_table(spark, data_dir, "receipt_events")
    )
    return write_table(ledger, output or new_scratch_path(spark, "ledger"))


def _read_payments_and_receipts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    payments = read_table(spark, data_dir, "order_events").filter(is_order_paid())
    return payments, read_table(spark, data_dir, "receipt_events")
