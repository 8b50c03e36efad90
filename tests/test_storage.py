from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from loanlab.operators.merging import distinct_rows
from loanlab.sources import database, scratch
from loanlab.sources.database import DatabaseTable, create_embedded_table
from loanlab.sources.storage import Outputs, StoredTable, VersionedFolder
from tests.support import assert_same_rows, settings, table, to_sorted_tuples


def failing_rows(spark):
    return spark.range(8).select(
        F.when(F.col("id") < 7, F.col("id"))
        .otherwise(F.raise_error("stopped"))
        .alias("id")
    )


def test_overwrite_replaces_data_atomically(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path))
    stored_table.overwrite(spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        stored_table.overwrite(failing_rows(spark))
    assert to_sorted_tuples(stored_table.read()) == [(0,), (1,)]

    stored_table.overwrite(spark.range(1))
    assert to_sorted_tuples(stored_table.read()) == [(0,)]
    assert [Path(version_dir).name for version_dir in stored_table.superseded()] == [
        "v000001",
        "v000002",
    ]


def test_overwrite_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    StoredTable(spark, str(tmp_path)).overwrite(spark.range(1))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_uncommitted_table_is_treated_as_missing(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "v000001"))
    stored_table = StoredTable(spark, str(tmp_path))
    assert not stored_table.exists()
    with pytest.raises(FileNotFoundError):
        stored_table.read()


def test_named_append_is_idempotent_across_compaction(spark, tmp_path):
    stored_table = StoredTable(
        spark,
        str(tmp_path),
        lambda df, new_df: df.union(new_df),
        lambda: spark.range(1),
    )
    stored_table.append(spark.range(5, 6), "first")
    stored_table.append(spark.range(5, 6), "first")
    assert to_sorted_tuples(stored_table.read()) == [(0,), (5,)]

    stored_table.compact()
    stored_table.append(spark.range(5, 6), "first")
    assert to_sorted_tuples(StoredTable(spark, str(tmp_path)).read()) == [(0,), (5,)]


def test_read_without_merge_function_raises_on_unmerged_changes(spark, tmp_path):
    StoredTable(spark, str(tmp_path), distinct_rows).append(spark.range(1))
    with pytest.raises(ValueError, match="unmerged"):
        StoredTable(spark, str(tmp_path)).read()


def test_long_running_writer_avoids_listing_and_deletes_own_superseded_versions(
    spark, tmp_path, monkeypatch
):
    StoredTable(spark, str(tmp_path)).overwrite(spark.range(1))
    stored_table = StoredTable(
        spark, str(tmp_path), distinct_rows, part=F.col("id") % 2
    )
    stored_table.append(spark.range(1, 2), position=0)
    with monkeypatch.context() as patch:
        patch.setattr(
            VersionedFolder, "versions", lambda _: pytest.fail("the folder was listed")
        )
        for position in (1, 2, 2, 3):
            stored_table.append(
                spark.range(2 * position, 2 * position + 1), position=position
            )
            stored_table.compact()
        stored_table.retire_own()
    assert to_sorted_tuples(StoredTable(spark, str(tmp_path)).read()) == [
        (0,),
        (1,),
        (2,),
        (4,),
        (6,),
    ]
    # Version 1 belongs to an earlier writer, and version 4 still holds the partition of odd IDs.
    assert sorted(version_dir.name for version_dir in tmp_path.iterdir()) == [
        "v000001",
        "v000004",
        "v000008",
    ]


def test_scratch_tables_are_deleted_on_scope_exit(spark):
    def exists_on_disk(df):
        return Path(df.inputFiles()[0].removeprefix("file:")).exists()

    def build():
        intermediate_dfs.append(scratch.materialize(spark.range(3)))
        return intermediate_dfs[0]

    intermediate_dfs = []
    with scratch.scratch_scope():
        result = scratch.materialize_result(spark, build)
        assert result.count() == 3 and not exists_on_disk(intermediate_dfs[0])
    assert not exists_on_disk(result)


def test_empty_partitioned_table_preserves_schema(spark):
    df = spark.range(0).select(F.lit("a").alias("part"), "id")
    stored_df = Outputs(spark, None).store("empty", df, partition_by=["part"])
    assert (stored_df.dtypes, stored_df.count()) == (df.dtypes, 0)


def test_scratch_tables_are_written_to_shared_directory(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {scratch.SHARED_FOLDER_SETTING: str(tmp_path)}):
            files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(str(tmp_path) in file for file in files)


def test_cluster_does_not_fall_back_to_local_storage(spark, monkeypatch):
    for module in (scratch, database):
        monkeypatch.setattr(module, "is_local", lambda _: False)
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "loanlab.test.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="share"):
        scratch.scratch_folder(spark)
    with pytest.raises(ValueError, match="server"):
        create_embedded_table(spark, "loans")


def test_database_overwrite_round_trips_data(spark):
    rows = [
        {
            "agency_name": "fannie ",
            "loan_seq_no": "é\U0001f3e0",
            "originate_year": 2001,
            "channel": "",
        },
        {
            "agency_name": "freddie",
            "loan_seq_no": "x" * 40_000,
            "originate_year": 2018,
            "original_interest_rate": 0.1,
        },
        {"agency_name": "freddie", "loan_seq_no": "007"},
    ]
    loans = table(
        spark,
        "training_loans",
        [*rows, rows[2] | {"original_interest_rate": float("nan")}],
    )
    target = create_embedded_table(spark, "loans")
    target.overwrite(loans.limit(0))
    assert target.read(spark).count() == 0

    target.overwrite(loans)
    target.overwrite(loans)
    stored_df = target.read(spark)
    assert stored_df.dtypes == loans.dtypes
    assert stored_df.rdd.getNumPartitions() > 1
    assert stored_df.filter(F.col("agency_name") == "freddie").count() == 3
    assert_same_rows(stored_df, table(spark, "training_loans", [*rows, rows[2]]))


def test_partial_database_write_failure_preserves_existing_table(spark):
    target = create_embedded_table(spark, "numbers")
    target.overwrite(spark.range(3))
    # The last row overflows the INTEGER column, so its task fails while the others commit.
    int_target = replace(target, properties={"createTableColumnTypes": "id INTEGER"})
    with pytest.raises(Exception, match="INTEGER"):
        int_target.overwrite(spark.range(2**31 - 100, 2**31 + 1))
    assert to_sorted_tuples(target.read(spark)) == [(0,), (1,), (2,)]
    assert (
        spark.read.jdbc(
            target.url,
            "(SELECT tablename FROM sys.systables WHERE tabletype = 'T') own",
        ).count()
        == 1
    )


def test_database_table_repr_omits_credentials():
    # Dummy password, used only in this test.
    assert "made-up" not in repr(
        DatabaseTable("jdbc:none", "loans", {"password": "made-up"})
    )
