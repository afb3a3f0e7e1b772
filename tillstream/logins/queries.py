"""Entry points that run the login jobs and reports on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstream.ads.cap import get_blacklisted_users
from tillstream.logins import anomalies, attacks, jobs, links, rules
from tillstream.plans.lineage import new_scratch_path
from tillstream.sources.tables import read_table, table_path, write_table
from tillstream.streaming.runner import DRAIN


def login_burst_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the login files and detect bursts of failures within two seconds."""
    source = table_path(data_dir, "feed_lines")
    output = new_scratch_path(spark, "login_bursts")
    return jobs.login_bursts(spark, source, output, run=DRAIN).read("warnings")


def login_pair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the login files and detect consecutive failures less than two seconds apart."""
    source = table_path(data_dir, "feed_lines")
    output = new_scratch_path(spark, "login_pairs")
    return jobs.login_pairs(spark, source, output, run=DRAIN).read("warnings")


def login_triple_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the login files and detect three consecutive failures within five seconds."""
    source = table_path(data_dir, "feed_lines")
    output = new_scratch_path(spark, "login_triples")
    return jobs.login_streaks(spark, source, output, run=DRAIN).read("warnings")


def stream_instant_login_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the login events and detect consecutive failures in arrival order."""
    source = table_path(data_dir, "login_events")
    output = new_scratch_path(spark, "instant_pairs")
    return jobs.instant_login_pairs(spark, source, output).read("warnings")


def stream_timely_login_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect three consecutive failures among logins that arrived less than three seconds late."""
    source = table_path(data_dir, "login_events")
    output = new_scratch_path(spark, "timely_triples")
    return jobs.timely_login_streaks(spark, source, output, run=DRAIN).read("warnings")


def login_alerts_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill alerts for all three failure rules and write them partitioned by ``kind``."""
    alerts = rules.build_all_alerts(_read_logins(spark, data_dir))
    return write_table(
        alerts, output or new_scratch_path(spark, "login_alerts"), ["kind"]
    )


def ip_password_spraying(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IPs with failed logins against ten or more accounts within ten minutes."""
    return attacks.detect_password_spraying(_read_logins(spark, data_dir))


def account_takeover_signs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful logins that follow at least three consecutive failures."""
    return attacks.detect_account_takeovers(_read_logins(spark, data_dir))


def account_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts connected through shared login IPs."""
    return links.find_account_rings(_read_logins(spark, data_dir))


def blacklist_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shared-IP hops from each account to the nearest user blacklisted for ad clicks."""
    blacklist = get_blacklisted_users(read_table(spark, data_dir, "ad_clicks"))
    return links.compute_suspect_distances(blacklist, _read_logins(spark, data_dir))


def login_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each login against its account's baseline."""
    return anomalies.compute_anomaly_scores(_read_logins(spark, data_dir))


def _read_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "login_events")
