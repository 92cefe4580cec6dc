import pytest
from pyspark.sql.functions import col, raise_error, when

from eventclass.operators.relational import create_local_df
from eventclass.sinks import tables
from eventclass.sinks.commit_log import CommitLog
from eventclass.sinks.tables import AppendTable, KeyedTable, read_append_table
from tests.support.comparison import assert_rows


def test_readers_see_commits_in_order_across_log_pages(spark, tmp_path):
    writer = CommitLog(spark, str(tmp_path))
    reader = CommitLog(spark, str(tmp_path))
    labels = [f"batch-{batch_id}" for batch_id in range(105)]
    for label in labels:
        writer.commit(writer.new_folder(label))
        if label == "batch-99":
            assert len(reader.folders()) == 100
    assert [folder.label for folder in reader.folders()] == labels
    assert reader.find("batch-104") and not reader.find("batch")


@pytest.mark.parametrize("label", ["", "a/b", "_hidden", "a=b"])
def test_rejects_labels_that_are_unsafe_folder_names(spark, tmp_path, label):
    with pytest.raises(ValueError, match="folder name"):
        CommitLog(spark, str(tmp_path)).new_folder(label)


def test_append_is_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    failing_df = spark.range(4).select(
        when(col("id") < 3, col("id")).otherwise(raise_error("lost")).alias("id")
    )
    with pytest.raises(Exception, match="lost"):
        table.append(failing_df, "first")
    assert table.read().isEmpty()
    for label in ("first", "first", "second"):
        table.append(spark.range(2), label)
    assert_rows(table.read(), [(0,), (1,)] * 2)
    assert_rows(table.increment("second"), [(0,), (1,)])


@pytest.mark.parametrize("compact_every", [2, 32])
def test_upserts_resolve_by_precedence_then_commit_order(
    spark, tmp_path, compact_every
):
    schema = "key string, at int, value string"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], ["at"], compact_every)
    batches = [
        [("a", 5, "kept"), (None, 1, "replaced"), ("b", 1, "untouched")],
        [(None, 1, "later"), ("c", 1, "replaced")],
        [("c", 2, "newer")],
        [("a", 4, "too old")],
    ]
    for batch_id, rows in [*enumerate(batches), (0, batches[0])]:
        table.upsert(create_local_df(spark, rows, schema), f"batch-{batch_id}")
    assert_rows(
        table.read(),
        [
            ("a", 5, "kept"),
            (None, 1, "later"),
            ("b", 1, "untouched"),
            ("c", 2, "newer"),
        ],
    )


@pytest.mark.parametrize(("at_once", "batches", "folders"), [(16, 200, 20), (2, 23, 4)])
def test_compaction_reduces_folders_scanned(
    spark, tmp_path, monkeypatch, at_once, batches, folders
):
    monkeypatch.setattr(tables, "_MERGED_AT_ONCE", at_once)
    table = AppendTable(spark, str(tmp_path), "id bigint")
    for batch_id in range(batches):
        table.append(
            spark.range(batch_id, batch_id + 1, numPartitions=1), f"batch-{batch_id}"
        )
    assert_rows(
        read_append_table(spark, str(tmp_path)),
        [(batch_id,) for batch_id in range(batches)],
    )
    assert (
        len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == folders
    )
    assert_rows(table.increment("batch-3"), [(3,)])
