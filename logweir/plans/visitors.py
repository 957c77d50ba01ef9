"""Visitor, session and site navigation queries."""

from pyspark.sql import DataFrame, SparkSession

from logweir.operators import cooccurrence, hosts, link_graph, navigation, sessions
from logweir.sources.tables import read_records, read_table


def top_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top 20 hosts by request count directly from raw log lines."""
    return hosts.top_hosts(read_table(spark, data_dir, "log_lines"))


def host_request_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each host's peak request count in any one-minute window, for crawler detection and rate limiting."""
    return hosts.request_bursts(read_records(spark, data_dir))


def host_resource_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights that measure how characteristic each resource is of each host."""
    return hosts.resource_tfidf(read_records(spark, data_dir))


def scanner_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect scanning campaigns: connected components of hosts that mostly get 404s, linked by shared missing paths."""
    return hosts.scanner_groups(read_records(spark, data_dir))


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize requests with a 30-minute inactivity timeout, returning session totals and entry and exit paths."""
    return sessions.visitor_sessions(read_records(spark, data_dir))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the navigation graph by counting page-to-page transitions."""
    return navigation.aggregate_page_transitions(read_records(spark, data_dir))


def page_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of pages viewed by many of the same hosts, with their lift."""
    return cooccurrence.page_cooccurrence(read_records(spark, data_dir))


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of every page in the navigation graph."""
    return link_graph.compute_pagerank(
        navigation.page_links(read_records(spark, data_dir))
    )


def click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of clicks from the home page to each page in the observed navigation graph."""
    return link_graph.click_depth(navigation.page_links(read_records(spark, data_dir)))


def dead_link_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer which pages likely contain dead links from each visitor's last page view before a 404."""
    return navigation.dead_link_sources(read_records(spark, data_dir))
