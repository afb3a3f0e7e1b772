"""Anomaly scoring of logins against a per-account baseline.

The baseline consists of the IPs and times of day of the account's successful logins, plus its
failure rate. Failed logins are excluded from the IP and time baselines so that an attacker cannot
poison them by retrying. Scoring is leave-one-out: a login is excluded from its own baseline.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count_if, get, lit, log2, when

from tillstream.functions.events import has, is_login_failure, is_login_success
from tillstream.functions.time import floor_div, utc_hour
from tillstream.operators.joins import salted_lookup_join
from tillstream.plans.skew import KeySlices

TIME_OF_DAY_BUCKETS = 6
# Priors for an account without history, and their weight as a pseudo-count of logins.
PRIOR_IP_PROBABILITY = 0.25
PRIOR_FAILURE_PROBABILITY = 0.15
PRIOR_WEIGHT = 2


def compute_anomaly_scores(logins: DataFrame) -> DataFrame:
    """Score each login by the surprisal, in bits, of its IP, time of day and outcome.

    ``score`` is the sum of the three. A null IP or timestamp contributes zero, and a login with a
    null user is scored against the priors alone.
    """
    logins = logins.withColumn(
        "part", floor_div(utc_hour("ts"), 24 // TIME_OF_DAY_BUCKETS).cast("int")
    )
    bucket_counts = [
        count_if(is_login_success() & (col("part") == bucket))
        for bucket in range(TIME_OF_DAY_BUCKETS)
    ]
    account_stats = logins.groupBy("user_id").agg(
        F.count("*").alias("attempts"),
        count_if(is_login_failure()).alias("failures"),
        count_if(is_login_success()).alias("successes"),
        array(*bucket_counts).alias("successes_by_part"),
    )
    user_ip_keys = ["user_id", "ip"]
    ip_stats = (
        logins.filter(is_login_success())
        .groupBy(*user_ip_keys)
        .agg(F.count("*").alias("from_ip"))
    )
    enriched = salted_lookup_join(logins, account_stats, ["user_id"], "left")
    enriched = salted_lookup_join(
        enriched, ip_stats, user_ip_keys, "left", KeySlices(logins, user_ip_keys)
    )

    def leave_one_out_probability(count: Column, prior: float) -> Column:
        own_success = is_login_success().cast("int")
        return _smoothed_probability(
            count - own_success, col("successes") - own_success, prior
        )

    ip_prob = leave_one_out_probability(col("from_ip"), PRIOR_IP_PROBABILITY)
    time_prob = leave_one_out_probability(
        get("successes_by_part", "part"), 1 / TIME_OF_DAY_BUCKETS
    )
    other_failures = col("failures") - is_login_failure().cast("int")
    failure_prob = _smoothed_probability(
        other_failures, col("attempts") - 1, PRIOR_FAILURE_PROBABILITY
    )
    surprisals = {
        "ip_surprise": when(has("ip"), -log2(ip_prob)).otherwise(0.0),
        "time_surprise": when(has("ts"), -log2(time_prob)).otherwise(0.0),
        "outcome_surprise": -log2(
            when(is_login_failure(), failure_prob).otherwise(1 - failure_prob)
        ),
    }
    score = sum(map(col, surprisals)).alias("score")
    return enriched.withColumns(surprisals).select(
        *logins.drop("part").columns, *surprisals, score
    )


def _smoothed_probability(count: Column, total: Column, prior: float) -> Column:
    occurrences = coalesce(count, lit(0))
    trials = coalesce(total, lit(0))
    return (occurrences + prior * PRIOR_WEIGHT) / (trials + PRIOR_WEIGHT)
