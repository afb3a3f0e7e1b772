"""Detection of attacks that the rapid login failure rules miss."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, when

from tillstream.functions.events import has, is_login_failure, is_login_success
from tillstream.functions.time import MINUTE
from tillstream.logins.rules import known_logins
from tillstream.operators.timeline import Timeline, count_before
from tillstream.operators.windows import SlidingWindows, merge_spans

SPRAYING_WINDOWS = SlidingWindows(size=10 * MINUTE, slide=MINUTE)


def detect_password_spraying(
    logins: DataFrame,
    windows: SlidingWindows = SPRAYING_WINDOWS,
    min_accounts: int = 10,
) -> DataFrame:
    """Return the IPs and windows with failed logins against at least ``min_accounts`` accounts."""
    failures = known_logins(logins).filter(is_login_failure() & (col("ip") != ""))
    keys = ["ip", "user_id"]
    # An account's window ranges never overlap, so counting ranges gives a distinct account count.
    account_ranges = windows.stretches(windows.spans(failures, keys), keys)
    ip_spans = merge_spans(
        account_ranges.drop("user_id").withColumn("accounts", lit(1)), ["ip"]
    )
    flagged_ranges = windows.stretches(ip_spans, ["ip"]).filter(
        col("accounts") >= min_accounts
    )
    return windows.expand(flagged_ranges).select(
        "ip", "window_end", "accounts", col("cnt").alias("fail_count")
    )


def detect_account_takeovers(logins: DataFrame, min_failures: int = 3) -> DataFrame:
    """Return successful logins that follow at least ``min_failures`` consecutive failures.

    ``new_ip`` is true if this is the account's first successful login from that IP.
    """
    valid_logins = known_logins(logins)
    # Gaps and islands: consecutive failures and the login that ends them share the same count of
    # preceding non-failures, which serves as the run id.
    with_run_ids = Timeline(valid_logins, ["user_id"]).scan(
        run=count_before(~is_login_failure())
    )
    success_aggs = [
        F.max(when(is_login_success(), col(name))).alias(name)
        for name in ("seq", "ip", "ts")
    ]
    runs = with_run_ids.groupBy("user_id", "run").agg(
        *success_aggs,
        count_if(is_login_failure()).alias("fail_count"),
        F.min("ts").alias("first_fail_ts"),
    )
    first_ip_logins = (
        valid_logins.filter(is_login_success() & has("ip"))
        .groupBy("user_id", "ip")
        .agg(F.min(struct("ts", "seq")).alias("first_use"))
        .select("first_use.seq", "first_use")
    )
    is_new_ip = when(has("ip"), has("first_use")).alias("new_ip")
    return (
        runs.filter(has("seq") & (col("fail_count") >= min_failures))
        .join(first_ip_logins, "seq", "left")
        .select("seq", "user_id", "ip", "ts", "fail_count", "first_fail_ts", is_new_ip)
    )
