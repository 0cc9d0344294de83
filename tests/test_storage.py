"""Tests for read consistency of stored tables and marts after overwrites, retries and failed writes."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gapscout.runtime import materialize, create_scratch_folder, get_shared_folder
from gapscout.sources.marts import MartStore, export_name
from gapscout.sources.quarantine import Quarantine, RejectedInputError
from gapscout.sources.tables import BatchTable, SnapshotTable
from tests.support import files_in, make_df, collect_sorted


def make_mart_df(spark, row_counts):
    rows = [
        (slug, f"{n:05d}", "QB", n * 7 % 10 / 10)
        for slug, num_rows in row_counts.items()
        for n in range(num_rows)
    ]
    return make_df(
        spark,
        rows,
        "category_group string, postal_code string, state string, opportunity_score double",
    )


def mart_row_counts(marts):
    return dict(marts.read().groupBy("category_group").count().collect())


def test_checkpoints_and_scratch_folders_are_under_shared_folder(spark):
    shared_path = get_shared_folder(spark).path
    assert create_scratch_folder(spark, "test").path.startswith(shared_path)
    assert (
        "ReliableCheckpointRDD"
        in materialize(spark.range(3)).rdd.toDebugString().decode()
    )
    assert shared_path in spark.sparkContext.getCheckpointDir()


def test_snapshot_can_be_replaced_by_job_that_reads_it(spark, folder):
    table = SnapshotTable(folder)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(1))
    for _ in range(3):
        table.replace(table.read().selectExpr("id + 1 AS id"))
    assert collect_sorted(SnapshotTable(folder).read()) == [(3,)]
    with pytest.raises(ValueError, match="already at version 3"):
        table.replace(spark.range(1), version=3)


def test_failed_write_preserves_previous_snapshot(spark, folder):
    table = SnapshotTable(folder)
    table.replace(spark.range(1))
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            spark.range(9).selectExpr("IF(id < 8, id, raise_error('disk full')) AS id")
        )
    assert collect_sorted(SnapshotTable(folder).read()) == [(0,), (1,)]


def test_append_is_idempotent_and_read_skips_uncommitted_batches(spark, folder):
    table = BatchTable(folder, "id bigint")
    assert table.read().isEmpty()
    table.append(spark.range(1), 0)
    table.append(spark.range(5), 0)
    spark.range(9).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet((folder / "batch=1").path)
    assert collect_sorted(table.read()) == [(0,)]
    table.append(spark.range(1, 2), 1)
    assert collect_sorted(table.read()) == [(0,), (1,)]


def test_batches_are_committed_when_cluster_disables_success_markers(
    spark, folder, configure
):
    configure({"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"})
    BatchTable(folder, "id bigint").append(spark.range(1), 0)
    assert BatchTable(folder, "id bigint").batches() == [0]


def test_mart_is_globally_sorted_across_files(spark, folder, many_partitions):
    marts = MartStore(folder)
    marts.publish(make_mart_df(spark, {"large": 400, "small": 3}), ["large", "small"])
    files = sorted(Path(marts.mart_folder("large").path).glob("*.parquet"))
    table = pa.concat_tables(pq.ParquetFile(file).read() for file in files)
    assert len(files) > 1 and table.num_rows == 400
    assert table == table.sort_by(
        [("opportunity_score", "descending"), ("postal_code", "ascending")]
    )


def test_edge_case_slugs_round_trip(spark, folder):
    row_counts = {
        "": 1,
        "007": 2,
        "a/b_=_100%": 3,
        "crêpes": 4,
        "crèpes": 5,
        "..": 6,
        "long" * 100: 7,
    }
    MartStore(folder).publish(make_mart_df(spark, row_counts), row_counts)
    assert mart_row_counts(MartStore(folder)) == row_counts


def test_publish_drops_marts_of_removed_groups(spark, folder):
    for slug in "abc":
        MartStore(folder).publish(make_mart_df(spark, {slug: 1}), [slug])
    assert mart_row_counts(MartStore(folder)) == {"c": 1}


def test_empty_mart_is_readable_after_publish(spark, folder):
    empty_df = make_mart_df(spark, {})
    MartStore(folder).publish(empty_df, ["unsupplied"])
    published_df = MartStore(folder).read()
    assert published_df.columns == empty_df.columns and published_df.isEmpty()


def test_republish_overwrites_only_given_groups(spark, folder):
    marts = MartStore(folder)
    marts.publish(
        make_mart_df(spark, {"kept": 3, "rerun": 3, "emptied": 3}),
        ["kept", "rerun", "emptied"],
    )
    files_before = files_in(marts.mart_folder("kept"))
    marts.republish(make_mart_df(spark, {"rerun": 2}), ["rerun", "emptied"])
    assert mart_row_counts(MartStore(folder)) == {"kept": 3, "rerun": 2}
    assert files_in(marts.mart_folder("kept")) == files_before


def test_rejected_rows_are_quarantined_and_logged(spark, folder, caplog):
    quarantine = Quarantine(folder)
    quarantine.set_aside(
        odd_rows=spark.range(2), no_rows=spark.range(2).filter(F.lit(False))
    )
    assert collect_sorted(quarantine.read("odd_rows")) == [(0,), (1,)]
    assert "odd_rows: 2 rows" in caplog.text and "no_rows" not in caplog.text


def test_strict_mode_raises_on_rejected_rows_before_job_runs(spark, folder):
    with pytest.raises(RejectedInputError, match="odd_rows: 2 rows"):
        Quarantine(folder, strict=True).guard(
            lambda: pytest.fail("the job ran"), odd_rows=spark.range(2)
        )


def test_failed_republish_preserves_previous_mart(spark, folder):
    marts = MartStore(folder)
    marts.publish(make_mart_df(spark, {"a": 3, "007": 3}), ["a", "007"])
    failing_state_col = F.expr("IF(postal_code < 8, state, raise_error('disk full'))")
    failing_df = make_mart_df(spark, {"007": 9}).withColumn("state", failing_state_col)
    for expected_count in (3, 2):
        with pytest.raises(Exception, match="full"):
            marts.republish(failing_df, ["007"])
        assert mart_row_counts(MartStore(folder)) == {"a": 3, "007": expected_count}
        marts.republish(make_mart_df(spark, {"007": 2}), ["007"])
    for _ in range(2):
        marts.publish(make_mart_df(spark, {"007": 5}), ["007"])
        assert mart_row_counts(MartStore(folder)) == {"007": 5}


def test_export_overwrites_same_path_on_every_run(spark, folder):
    marts = MartStore(folder / "marts")
    export_dir = folder / "new" / "exports"
    for row_counts in ({"a": 5, "b": 1}, {"a": 3, "b": 2}, {"a": 4}):
        marts.publish(make_mart_df(spark, row_counts), "abc")
        marts.export(export_dir, "abc")
        exported_counts = {
            path.name: pq.read_table(path).num_rows
            for path in Path(export_dir.path).iterdir()
        }
        assert exported_counts == {
            export_name(slug): row_counts.get(slug, 0) for slug in "ab"
        }
