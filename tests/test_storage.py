"""Test warehouse tables, their write modes, and scratch storage."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from basketry.operators.frames import create_local_dataframe
from basketry.operators.steps import run_with_retries
from basketry.sources.scratch import materialize, scratch_scope, get_shared_folder
from basketry.sources.warehouse import MissingTableError, Table
from tests.support import collect_sorted


@pytest.fixture
def table(warehouse):
    return warehouse.table("numbers")


@pytest.fixture
def frame(spark):
    return lambda *rows: create_local_dataframe(spark, rows, "id bigint, n bigint")


def test_reading_missing_table_raises(table):
    assert not table.exists()
    with pytest.raises(MissingTableError):
        table.read()


def test_reader_keeps_snapshot_when_table_is_replaced(table, frame):
    snapshot_df = table.replace(frame((1, 1)))
    assert collect_sorted(table.replace(snapshot_df.withColumn("n", col("n") + 1))) == [
        (1, 2)
    ]
    assert collect_sorted(snapshot_df) == [(1, 1)]
    assert len(table.reclaimable()) == 1


def test_version_returns_latest_after_each_publish(table, frame):
    draft = table.draft(frame((1, 1)))
    for version_number in range(1, 20):
        table.publish(replace(draft, base=table.version()))
        assert table.version().number == version_number


def test_second_concurrent_writer_fails(table, frame):
    first_draft = table.draft(frame((1, 1)))
    second_draft = table.draft(frame((2, 2)))
    table.publish(first_draft)
    with pytest.raises(FileExistsError):
        table.publish(second_draft)
    assert collect_sorted(table.read()) == [(1, 1)]


def test_batch_append_is_idempotent_after_compaction(table, frame):
    table.append(frame((1, 1)), batch=0)
    table.append(frame((2, 2)), batch=1)
    table.compact()
    table.append(frame((2, 2)), batch=1)
    assert collect_sorted(table.read()) == [(1, 1), (2, 2)]
    assert len(table.version().parts) == 1


@pytest.mark.parametrize(("error", "attempts"), [(TimeoutError, 3), (ValueError, 1)])
def test_retries_only_transient_errors_at_most_twice(error, attempts):
    calls = []

    def failing_step():
        calls.append(1)
        raise error

    with pytest.raises(error):
        run_with_retries(failing_step)
    assert len(calls) == attempts


def test_materialize_writes_to_checkpoint_dir(spark, frame):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        path.startswith(checkpoint_uri)
        for path in materialize(frame((1, 1))).inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_files(spark, frame):
    outer_df = materialize(frame((1, 1)))
    with scratch_scope(spark):
        scoped_files = [
            Path(uri.removeprefix("file:"))
            for uri in materialize(outer_df).inputFiles()
        ]
        assert scoped_files[0].exists()
    assert not scoped_files[0].exists()
    assert collect_sorted(outer_df) == [(1, 1)]


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
