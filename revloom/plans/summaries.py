"""Small pre-aggregated tables that serve queries without a full scan of the revision history."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hll_union_agg, lit

from revloom.operators import years
from revloom.operators.deliveries import (
    explode_new_and_old_values,
    deduplicate_deliveries,
    update_counts,
    with_existing_row,
)
from revloom.operators.filters import with_year
from revloom.operators.sketches import build_contributor_sketches, rollup_sketches
from revloom.sources.feed import filter_valid_deliveries
from revloom.sources.scratch import scratch_scope, snapshot
from revloom.sources.store import Store, Table

YEAR_COUNTS = Table(
    "year_counts",
    "year int, contributor string, n_stored bigint, n_added bigint",
    key=("year", "contributor"),
    sort_by="contributor",
)
COUNTED_IDS = Table("counted_ids", "rid bigint", sort_by="rid")
ADDED_REVISIONS = Table(
    "added_revisions",
    "rid bigint, delivery_id bigint, year int, contributor string",
    key=("rid",),
    sort_by="rid",
)
YEAR_MAPS = Table(
    "year_maps",
    "year int, chunk_no bigint, counts map<string,bigint>",
    partition_by=("year",),
)
CONTRIBUTOR_SKETCHES = Table(
    "contributor_sketches", "dump_no int, year int, sketch binary"
)


def init_year_counts(history: DataFrame, store: Store) -> None:
    """Initialize revision counts per year and contributor from ``history`` if not yet stored."""
    counts = years.count_revisions_per_contributor_year(history).withColumnRenamed(
        "n_revisions", "n_stored"
    )
    if YEAR_COUNTS.name not in store.manifest().tables:
        with store.commit() as commit:
            commit.replace(YEAR_COUNTS, counts.withColumn("n_added", lit(0)))
            commit.replace(COUNTED_IDS, history.select("rid").distinct())


def refresh_year_counts(
    feed: DataFrame, store: Store, increments: int = 1
) -> DataFrame:
    """Add feed revisions missing from the history to the stored counts and return the counts.

    Each revision is counted once, using the values from its earliest delivery. ``ADDED_REVISIONS``
    tracks that delivery, so duplicate and out-of-order deliveries are safe. The feed is committed
    in up to ``increments`` batches, and completed batches survive an interrupted run. Data skipping
    limits reads of the stored ids and counts to key ranges around the incoming rows.
    """
    deliveries = with_year(filter_valid_deliveries(feed)).select(
        "rid", "delivery_id", *YEAR_COUNTS.key
    )
    counted_ids = store.read_near(COUNTED_IDS, deliveries)
    new_revisions = deduplicate_deliveries(deliveries, ["rid"]).join(
        counted_ids, "rid", "left_anti"
    )
    with scratch_scope():
        for batch in _split_into_increments(new_revisions, increments):
            joined = with_existing_row(
                batch, store.read_near(ADDED_REVISIONS, batch), ["rid"]
            )
            earliest = joined.filter("held IS NULL OR delivery_id < held.delivery_id")
            upserts = snapshot(earliest, "additions")
            if upserts.n_rows:
                counts = store.read_near(
                    YEAR_COUNTS, upserts.rows, explode_new_and_old_values("contributor")
                )
                updated_counts = update_counts(
                    counts, upserts.rows, YEAR_COUNTS.key, "n_added"
                )
                with store.commit() as commit:
                    commit.upsert(YEAR_COUNTS, updated_counts)
                    commit.upsert(ADDED_REVISIONS, upserts.rows)
    return read_year_counts(store)


def read_year_counts(store: Store) -> DataFrame:
    """Read the counts: ``n_stored`` from the history, ``n_added`` from the feed, and their sum."""
    total = col("n_stored") + col("n_added")
    return store.read(YEAR_COUNTS).filter(total > 0).withColumn("n_revisions", total)


def store_year_maps(revisions: DataFrame, store: Store) -> None:
    """Overwrite ``YEAR_MAPS`` with per-year maps of contributor to revision count."""
    with scratch_scope(), store.commit() as commit:
        commit.replace(
            YEAR_MAPS,
            years.build_count_maps(
                years.count_revisions_per_contributor_year(revisions)
            ),
        )


def compare_year_maps(store: Store, keys_year: int, entries_year: int) -> DataFrame:
    """Full outer join the map keys of ``keys_year`` with the map entries of ``entries_year``.

    Reads only those two partitions. ``in_keys`` flags contributors present in ``keys_year``, and
    ``n_revisions`` is null for contributors absent from ``entries_year``.
    """
    maps, year = store.read(YEAR_MAPS), col("year")
    keys = years.explode_map_keys(maps.filter(year == keys_year))
    entries = years.explode_map_entries(maps.filter(year == entries_year)).drop("year")
    joined = keys.join(entries, "contributor", "full")
    return joined.select(
        "contributor", year.isNotNull().alias("in_keys"), "n_revisions"
    )


def store_contributor_sketches(revisions: DataFrame, store: Store) -> None:
    """Merge the contributors in ``revisions`` into the stored HLL sketch for each dump and year."""
    sketches = store.read(CONTRIBUTOR_SKETCHES).unionByName(
        build_contributor_sketches(revisions)
    )
    merged = sketches.groupBy("dump_no", "year").agg(
        hll_union_agg("sketch").alias("sketch")
    )
    with store.commit() as commit:
        commit.replace(CONTRIBUTOR_SKETCHES, merged)


def estimate_contributors(store: Store) -> DataFrame:
    """Estimate distinct contributors from sketches, per dump and year and at all rollup levels."""
    return rollup_sketches(store.read(CONTRIBUTOR_SKETCHES))


def _split_into_increments(
    deliveries: DataFrame, max_batches: int
) -> Iterator[DataFrame]:
    """Yield up to ``max_batches`` batches covering consecutive, equal-width delivery id ranges."""
    delivery_id = col("delivery_id")
    staged = snapshot(
        deliveries, "deliveries", first=F.min(delivery_id), last=F.max(delivery_id)
    )
    if staged.n_rows:
        min_id = staged.metrics["first"]
        max_id = staged.metrics["last"]
        range_size = (max_id - min_id) // max_batches + 1
        for start in range(min_id, max_id + 1, range_size):
            yield staged.rows.filter(
                delivery_id.between(start, min(start + range_size - 1, max_id))
            )
