"""Test seeded key sampling and the referential integrity of sampled datasets."""

from hashlib import md5

import pytest

from basketry.operators.sampling import KeySampler
from basketry.plans.exports import read_export
from basketry.plans.sample import sample_folder
from tests.samples import CLEAN_TABLES
from tests.support import sort_rows, collect_sorted, write_csv_folder


@pytest.mark.parametrize(
    ("n", "seed", "partitions"), [(0, 1, 2), (37, 42, 1), (37, 7, 5), (3000, 42, 3)]
)
def test_sampler_selects_keys_with_lowest_hashes(spark, n, seed, partitions):
    df = spark.range(9000, numPartitions=partitions).selectExpr("id % 3000 - 10 AS key")
    expected = sorted(
        range(-10, 2990), key=lambda key: md5(f"{seed}-{key}".encode()).hexdigest()
    )[:n]
    assert collect_sorted(KeySampler(df, "key", seed).take(n)) == sort_rows(
        zip(expected)
    )


def test_sampling_all_users_drops_only_unreferenced_catalog_rows(spark, tmp_path):
    source_dir = write_csv_folder(tmp_path / "full", CLEAN_TABLES)
    output_dir = str(tmp_path / "sample")
    report = sample_folder(spark, source_dir, output_dir, n_users=3)
    assert (report.users, report.orders, report.products) == (3, 8, 4)
    assert list(report.rows.values()) == [8, 4, 3, 3, 8, 2]
    for name, df in read_export(spark, output_dir).items():
        assert collect_sorted(df) == sort_rows(
            CLEAN_TABLES[name] if "order" in name else CLEAN_TABLES[name][:-1]
        )


def test_sampling_more_users_than_available_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="cannot draw 4 of 3"):
        sample_folder(
            spark,
            write_csv_folder(tmp_path / "full", CLEAN_TABLES),
            str(tmp_path / "sample"),
            n_users=4,
        )
    assert not (tmp_path / "sample").exists()
