"""Read and write the input tables in a data folder, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from revloom import schemas


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, without any normalization."""
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def write_table(df: DataFrame, data_dir: str, name: str) -> None:
    """Write the declared columns of a table; fails if the table already exists."""
    columns = StructType.fromDDL(schemas.TABLES[name]).names
    df.select(columns).write.parquet(f"{data_dir}/{name}.parquet")


def read_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read flat revisions, with null strings filled as the operators expect."""
    return fill_null_strings(read_table(spark, data_dir, "revisions"))


def read_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read nested articles, with null strings filled as the operators expect."""
    return fill_null_strings(read_table(spark, data_dir, "articles"))


def read_raw_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw page records, repartitioned if needed for parallel parsing."""
    return ensure_min_parallelism(read_table(spark, data_dir, "raw_pages"))


def fill_null_strings(df: DataFrame) -> DataFrame:
    """Replace null titles and null (hidden) contributors with ``''``, as a dump load does.

    Joins and distinct counts ignore nulls, but hidden contributors must be counted.
    """
    return df.fillna(
        "", [name for name in ("title", "contributor") if name in df.columns]
    )


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that would use at most half the cores; larger inputs are unchanged.

    XML compresses so well that one small Parquet file can take minutes to parse.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )
