"""Versioned text exports. Each run writes a new version; the latest complete one is current::

    <target>/edition-0001/dump_no=1/part-*.txt

Overwriting therefore deletes nothing, and a failed export leaves the previous version in place.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from revloom.functions.expressions import ColumnOrName, as_column
from revloom.sources.folders import Folder

_VERSION_PATTERN = re.compile(r"edition-(\d+)")
_FINISHED_MARKER = "_FINISHED"


def write_text(
    df: DataFrame,
    line_column: ColumnOrName,
    target: str,
    partition_by: Sequence[str] = (),
    overwrite: bool = False,
) -> str:
    """Write ``line_column`` as newline-terminated UTF-8 text and return the new version's folder."""
    spark = df.sparkSession
    check_target(spark, target, overwrite)
    folder = Folder(spark, target)
    version_name = f"edition-{max(_list_versions(folder), default=0) + 1:04d}"
    lines = df.select(*partition_by, as_column(line_column).alias("value"))
    lines.write.partitionBy(*partition_by).text(f"{folder.path}/{version_name}")
    folder.publish_text(f"{version_name}/{_FINISHED_MARKER}", "")
    return f"{folder.path}/{version_name}"


def check_target(spark: SparkSession, target: str, overwrite: bool) -> None:
    """Raise if ``target`` contains anything but incomplete versions, unless ``overwrite`` is set."""
    if overwrite:
        return
    unexpected = [
        name
        for name in Folder(spark, target).names()
        if not _VERSION_PATTERN.fullmatch(name)
    ]
    if unexpected or get_latest_version_folder(spark, target):
        raise FileExistsError(f"{target} already holds output; ask to overwrite it")


def get_latest_version_folder(spark: SparkSession, target: str) -> str | None:
    """Return the folder of the latest complete export under ``target``, if any."""
    folder = Folder(spark, target)
    for _, name in sorted(_list_versions(folder).items(), reverse=True):
        if folder.contains(f"{name}/{_FINISHED_MARKER}"):
            return f"{folder.path}/{name}"
    return None


def _list_versions(folder: Folder) -> dict[int, str]:
    return {
        int(match[1]): match[0]
        for match in map(_VERSION_PATTERN.fullmatch, folder.names())
        if match
    }
