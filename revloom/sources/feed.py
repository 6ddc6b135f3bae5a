"""Read the live feed: Parquet files of delivery events, each describing one revision."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from revloom import schemas
from revloom.sources.arrivals import build_file_stream_reader
from revloom.sources.store import Table
from revloom.sources.tables import fill_null_strings

INVALID_DELIVERIES = Table(
    "broken_deliveries", schemas.REVISION_FEED, key=("delivery_id",)
)


def read_feed_stream(
    spark: SparkSession, location: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream deliveries from files arriving at a folder or glob."""
    return (
        build_file_stream_reader(spark, files_per_batch)
        .schema(schemas.REVISION_FEED)
        .parquet(location)
    )


def filter_valid_deliveries(feed_df: DataFrame) -> DataFrame:
    """Return deliveries that have a revision id and a timestamp, with null strings filled."""
    return fill_null_strings(feed_df.filter(is_valid_delivery()))


def filter_invalid_deliveries(feed_df: DataFrame) -> DataFrame:
    """Return deliveries that are missing a revision id or timestamp, unchanged."""
    return feed_df.filter(~is_valid_delivery())


def is_valid_delivery() -> Column:
    """Return whether a delivery has a non-null revision id and timestamp."""
    return col("rid").isNotNull() & col("ts").isNotNull()
