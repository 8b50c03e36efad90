"""Merge strategies and partition keys for incrementally updated tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlab.columns import LOAN_ID, LOAN_KEY
from loanlab.operators.joins import lookup_join
from loanlab.sources.delimited import LINEAGE_COLUMNS
from loanlab.sources.layouts import AGENCIES, Layout

MERGE_ACTION = "merge_action"

_LOAN_PARTITIONS = 32


def loan_partition_key() -> Column:
    """Hash-partition by loan ID prefix. When IDs start with their quarter, a release's new loans share a partition."""
    return F.pmod(F.xxhash64(F.substring(LOAN_ID, 1, 6)), F.lit(_LOAN_PARTITIONS))


def day_partition_key(timestamp_col: str) -> Column:
    """Partition by UTC day."""
    return F.coalesce(F.floor(F.unix_seconds(timestamp_col) / 86_400), F.lit(0))


def layout_partition_key(layout: Layout) -> Column:
    """Partition monthly rows by calendar quarter to match releases (-1 for invalid periods), and loan records by ID."""
    for agency in AGENCIES:
        if layout == agency.performance:
            return F.coalesce(
                F.floor(agency.period_format.month_number("report_period") / 3),
                F.lit(-1),
            )
    return loan_partition_key()


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Keep the latest row per key by ``order_cols``. Unlike a window, aggregating reduces skew before the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_cols)).alias("latest")
    )
    return latest.select(*keys, "latest.*").select(*df.columns)


def as_initial_snapshot(df: DataFrame) -> DataFrame:
    """Prepare the initial snapshot for :func:`upsert`, with ``merge_action`` set to ``kept`` and null lineage."""
    lineage_types = {
        "delivered_at": "timestamp",
        "file_path": "string",
        "line_no": "bigint",
    }
    return df.withColumns(
        {MERGE_ACTION: F.lit("kept")}
        | {name: F.lit(None).cast(dtype) for name, dtype in lineage_types.items()}
    )


def upsert(stored: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace all stored rows of each updated key with its latest update, or insert it if the key is new.

    Stored rows retain their lineage, so an older delivery applied out of order cannot overwrite a newer one.
    ``merge_action`` records whether the key was in the initial snapshot (``updated``) or not (``inserted``).

    Keys are never broadcast. Spark would estimate their size as a few columns' share of the compressed files, and so
    mistake millions of keys for a small table and collect them on the driver.
    """
    updated_keys = updates.select(*keys).distinct().hint("merge")
    is_snapshot_row = F.col(MERGE_ACTION) == "kept"
    unchanged = lookup_join(stored.filter(is_snapshot_row), updated_keys, keys, "anti")

    candidates = stored.filter(~is_snapshot_row).unionByName(
        updates, allowMissingColumns=True
    )
    matched_keys = lookup_join(
        stored.filter(F.col(MERGE_ACTION) != "inserted").select(*keys),
        updated_keys,
        keys,
        "semi",
    )
    matched_actions = matched_keys.distinct().withColumn(
        "known_action", F.lit("updated")
    )
    latest = latest_per_key(candidates, keys, LINEAGE_COLUMNS).join(
        matched_actions.hint("merge"), list(keys), "left"
    )
    action = F.coalesce(MERGE_ACTION, "known_action", F.lit("inserted"))
    return unchanged.unionByName(
        latest.withColumn(MERGE_ACTION, action).drop("known_action")
    )


def earliest_default(stored: DataFrame, new_defaults: DataFrame) -> DataFrame:
    """Keep the earliest ``added_at`` per defaulted loan. Null marks the initial load and precedes any timestamp."""
    in_initial_load = F.max(F.col("added_at").isNull())
    return (
        stored.unionByName(new_defaults)
        .groupBy(*LOAN_KEY)
        .agg(F.when(~in_initial_load, F.min("added_at")).alias("added_at"))
    )


def all_rows(stored: DataFrame, more: DataFrame) -> DataFrame:
    """Append the incoming rows without deduplicating."""
    return stored.unionByName(more)


def added_up(stored: DataFrame, more: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge the stored and incoming rows by summing the non-key columns per key."""
    sums = [F.sum(name).alias(name) for name in stored.columns if name not in keys]
    return stored.unionByName(more).groupBy(*keys).agg(*sums)


def distinct_rows(stored: DataFrame, more: DataFrame) -> DataFrame:
    """Union the stored and incoming rows and remove duplicates."""
    return stored.unionByName(more).distinct()
