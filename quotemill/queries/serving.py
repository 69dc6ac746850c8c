"""Queries that serve read requests against the lake's zones."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import paging
from quotemill.operators.past_pages import get_curated_pages_as_of
from quotemill.plans.hot import ingest_requests
from quotemill.plans.monitoring import zone_stats
from quotemill.queries.snapshot import Snapshot, read_curated_documents


def lake_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return metrics for each zone: Raw objects and bytes, Staging rows and tickers, Curated documents and anomaly rate."""
    snapshot = Snapshot(spark, folder)
    return zone_stats(
        spark, snapshot.listing, snapshot.quotes, snapshot.scored_documents
    )


def serve_raw_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first page of Raw objects under each inventory request's prefix."""
    snapshot = Snapshot(spark, folder)
    return paging.raw_pages(snapshot.table("read_requests"), snapshot.listing())


def serve_staging_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the page of quotes for each Staging request, newest first."""
    snapshot = Snapshot(spark, folder)
    return paging.staging_pages(snapshot.table("read_requests"), snapshot.quotes())


def serve_curated_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest documents or the highest-scoring anomalies for each Curated request."""
    snapshot = Snapshot(spark, folder)
    return paging.curated_pages(
        snapshot.table("read_requests"), snapshot.scored_documents()
    )


def serve_gateway_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all posted requests, then return each Curated request's page of full documents as of its request time."""
    snapshot = Snapshot(spark, folder)
    lake = snapshot.curated_lake("model_artifacts", model=snapshot.model())
    initial_documents = read_curated_documents(lake)
    ingest_requests(lake, snapshot.table("hot_requests"))
    return get_curated_pages_as_of(
        snapshot.table("read_requests"), initial_documents, lake.hot_journal.read()
    )
