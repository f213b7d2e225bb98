"""Test that streaming jobs interrupted mid-batch resume without losing or duplicating rows."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit, substring_index
from basketry.models.staging import stage_lines, stage_orders
from basketry.sources.dataset import Dataset
from basketry.sources.warehouse import Table
from basketry.streaming import lines
from basketry.streaming.feeds import table_stream
from basketry.streaming.ingest import build_ingest_job
from tests.samples import LINE_HEADER, START_TIME
from tests.support import collect_sorted, write_parquet, write_tables

STREAMED_TABLES = (
    "raw_orders",
    "raw_order_products_prior",
    "raw_order_products_train",
    "delivered_orders",
    "delivered_lines",
)


def fail_on_first_publish(monkeypatch, after: bool) -> None:
    """Make the job fail on its first publish: just after the commit if `after` is true, otherwise just before it."""
    original_publish = Table.publish
    should_publish = iter([after])

    def failing_publish(*args, **kwargs):
        if next(should_publish, False):
            original_publish(*args, **kwargs)
        raise InterruptedError("stopped by the test")

    monkeypatch.setattr(Table, "publish", failing_publish)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes rows to a table's inbox folder and returns its streaming DataFrame."""

    def write_delivery(table_name: str, *rows: tuple):
        folder = tmp_path / "inbox" / f"{table_name}.parquet"
        write_parquet(
            folder / f"{len(list(folder.glob('*')))}.parquet", table_name, list(rows)
        )
        return table_stream(Dataset(spark, str(folder.parent)), table_name)

    return write_delivery


def line(order_id: int, day: int, product_id: int = 100, reordered: int = 0) -> tuple:
    return (
        order_id,
        product_id,
        1,
        reordered,
        "prior",
        1,
        START_TIME + timedelta(days=day),
    )


def order(order_id: int, day: int) -> tuple:
    return order_id, 9, "prior", 1, 0, "08", None, 1, START_TIME + timedelta(days=day)


def test_dedup_keeps_rows_exactly_seven_days_late_and_drops_later_ones(
    warehouse, deliver
):
    job = lines.build_dedup_job(
        deliver("delivered_lines", line(1, day=0), line(2, day=7)), warehouse
    )
    job.catch_up()
    for rows in ([line(3, day=7)], [line(1, day=0), line(4, day=0), line(5, day=-1)]):
        deliver("delivered_lines", *rows)
        job.catch_up()
    assert collect_sorted(job.read().select("order_id")) == [(1,), (2,), (3,), (4,)]


def test_unmatched_line_is_buffered_until_watermark_passes(warehouse, deliver):
    lines_stream = deliver("delivered_lines", line(1, day=0), line(2, day=0))
    job = lines.build_match_job(lines_stream, deliver("delivered_orders"), warehouse)
    job.catch_up()
    assert lines.waiting_lines(warehouse).count() == 2
    for order_id, late_orders in ((3, [order(1, day=0)]), (4, [])):
        deliver("delivered_lines", line(order_id, day=9))
        deliver("delivered_orders", order(order_id, day=9), *late_orders)
        job.catch_up()
    assert lines.waiting_lines(warehouse).count() == 0
    assert collect_sorted(job.read().select("order_id", "user_id")) == [
        (1, 9),
        (2, None),
        (3, 9),
        (4, 9),
    ]


def test_replay_into_persistent_warehouse_processes_each_delivery_once(
    spark, tmp_path, warehouse
):
    deliveries = [
        (1, 100, 1, 0, "prior", delivery_no, START_TIME) for delivery_no in (1, 2)
    ]
    for n_deliveries in (1, 2):
        data_dir = write_tables(
            tmp_path / str(n_deliveries), {"delivered_lines": deliveries[:n_deliveries]}
        )
        counts_df = lines.stream_line_checks(spark, data_dir, warehouse.folder)
        assert (
            collect_sorted(counts_df.select("delivery_no", "n_lines"))
            == [(1, 1), (2, 1)][:n_deliveries]
        )


def test_ingests_csv_files_exactly_once_and_quarantines_bad_records(
    tmp_path, warehouse
):
    # The malformed records are synthetic test data.
    csv_files = {
        "day 1/order_products__prior.csv": f'{LINE_HEADER}\n1,2,3,0\n\n{LINE_HEADER}\n"4","5","6","1"\n',
        "day 1/order_products__prior_old.csv": f"{LINE_HEADER}\n9,9,9,9\n",
        "day 2/order_products__train.csv": "PRODUCT_ID,order_id,reordered,add_to_cart_order\n7,8,1,2\n7,8\n",
        "day 3/order_products__train.csv": "order_id,product_id\n1,1\n",
    }
    for relative_path, content in csv_files.items():
        path = tmp_path / "inbox" / relative_path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(content)
    job = build_ingest_job(str(tmp_path / "inbox"), warehouse, files_per_batch=2)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="by the test"
    ):
        fail_on_first_publish(patch, after=True)
        job.catch_up()
    job.catch_up()
    assert collect_sorted(job.read()) == [
        ("day 1", 1, 2, 3, 0, "prior"),
        ("day 1", 4, 5, 6, 1, "prior"),
        ("day 2", 8, 7, 2, 1, "train"),
    ]
    file_suffix = substring_index("file", "__", -1)
    assert collect_sorted(
        warehouse.read("quarantined_lines").select(
            "folder", file_suffix, "reason", "body"
        )
    ) == [
        ("day 1", "prior.csv", "bad_integer", LINE_HEADER),
        ("day 2", "train.csv", "field_count", "7,8"),
        ("day 3", "train.csv", "empty_integer", "1,1"),
    ]


def test_malformed_csv_record_is_quarantined_intact_without_partial_ingestion(
    tmp_path, warehouse
):
    # The malformed records are synthetic test data.
    bad_records = ["  ", '5,"x\n7,7,7,1\ny",1,0', "8,8,8,1\x1fjunk"]
    path = tmp_path / "inbox" / "day 1" / "order_products__prior.csv"
    path.parent.mkdir(parents=True)
    path.write_text("\n".join([LINE_HEADER, *bad_records, "1,2,3,0\r\n"]))
    job = build_ingest_job(str(tmp_path / "inbox"), warehouse)
    job.catch_up()
    assert collect_sorted(job.read()) == [("day 1", 1, 2, 3, 0, "prior")]
    assert [
        body
        for (body,) in collect_sorted(
            warehouse.read("quarantined_lines").select("body")
        )
    ] == bad_records


def test_orders_are_salted_only_when_backlog_has_hot_key(spark, tmp_path, warehouse):
    uniform_tables = {
        "delivered_lines": [
            (order_id, 100, 1, 0, "prior", 1, START_TIME) for order_id in range(1000)
        ]
    }
    dataset = Dataset(spark, write_tables(tmp_path / "data", uniform_tables))
    assert (
        lines.stream_order_line_match(spark, dataset.folder, warehouse.folder).count()
        == 1000
    )
    assert (
        tmp_path / "warehouse" / "settled_lines" / "salts.txt"
    ).read_text().strip() == "1"
    skewed_df = dataset.read("delivered_lines").withColumn("order_id", lit(7))
    assert lines.estimate_salt_count(skewed_df) == min(
        spark.sparkContext.defaultParallelism, lines.MAX_MATCH_SALTS
    )
