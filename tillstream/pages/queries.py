"""Entry points that run the web page job and reports on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstream.pages import jobs, lateness, navigation, rankings
from tillstream.plans.lineage import new_scratch_path
from tillstream.sources.tables import read_table, table_path, write_table
from tillstream.streaming.runner import DRAIN


def hot_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the access log and return the final top three URLs per sliding window."""
    source = table_path(data_dir, "access_lines")
    output = new_scratch_path(spark, "hot_pages")
    return jobs.hot_pages(spark, source, output, run=DRAIN).read("ranking")


def url_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count GET requests per URL in ten-minute windows that slide every five seconds."""
    return rankings.count_hits(_read_page_requests(spark, data_dir))


def hot_pages_without_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three pages per sliding window, excluding stylesheets and scripts."""
    return rankings.rank_top_pages(_read_page_requests(spark, data_dir), assets=False)


def request_lateness(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Label GET requests as on time, late or too late, and write them partitioned by status."""
    labelled_requests = lateness.label_request_lateness(
        _read_page_requests(spark, data_dir)
    )
    return write_table(
        labelled_requests, output or new_scratch_path(spark, "lateness"), ["status"]
    )


def url_count_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every URL count correction triggered by a late request."""
    return lateness.compute_count_corrections(_read_page_requests(spark, data_dir))


def hot_pages_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-three ranks that late requests changed between first and final publication."""
    return lateness.find_ranking_revisions(_read_page_requests(spark, data_dir))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of each page-to-page transition."""
    return navigation.compute_page_transitions(_read_page_requests(spark, data_dir))


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score pages by PageRank over visitors' page transitions."""
    return navigation.compute_page_importance(_read_page_requests(spark, data_dir))


def _read_page_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_requests")
