"""Tests for reading and writing CSV. The malformed records are synthetic."""

import csv
import gzip
import io

import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from basketry.operators.frames import create_local_dataframe
from basketry.plans.exports import read_export, export_to_scratch
from basketry.plans.inspection import csv_scan_inferred, scan_archived_files
from basketry.sources import csv_files, files
from basketry.sources.csv_lines import lines_are_records, read_records
from basketry.sources.dataset import Dataset
from basketry.sources.schemas import AISLE_SCHEMA
from tests.samples import EDGE_CASE_STRINGS, generate_dirty_tables
from tests.support import sort_rows, collect_sorted, write_tables


@pytest.fixture
def csv_file(tmp_path):
    def write(text: str) -> str:
        path = tmp_path / "table.csv"
        path.write_bytes(text.encode())
        return str(path)

    return write


@pytest.fixture
def split_small_files(configure):
    configure({"spark.sql.files.maxPartitionBytes": "1000"})


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@example(names=[None, *EDGE_CASE_STRINGS])
@given(names=st.lists(st.text('",\\\n\r #a', max_size=6), min_size=150, max_size=150))
def test_round_trip_preserves_arbitrary_text(spark, tmp_path_factory, names):
    output_dir = tmp_path_factory.mktemp("export") / "aisles.csv"
    csv_files.write_csv(
        create_local_dataframe(spark, enumerate(names), AISLE_SCHEMA), str(output_dir)
    )
    expected = [(index, name or None) for index, name in enumerate(names)]
    assert (
        collect_sorted(csv_files.read_typed(spark, str(output_dir), AISLE_SCHEMA))
        == expected
    )

    stdlib_rows = []
    for part_file in output_dir.glob("part-*"):
        with part_file.open(newline="", encoding="utf-8") as file:
            stdlib_rows += [
                (int(row["aisle_id"]), row["aisle"] or None)
                for row in csv.DictReader(file)
            ]
    assert sort_rows(stdlib_rows) == expected


def test_round_trip_preserves_all_raw_table_columns(spark, odd_dir):
    originals = generate_dirty_tables()
    for name, df in read_export(spark, export_to_scratch(spark, odd_dir)).items():
        assert collect_sorted(df) == sort_rows(
            [None if value == "" else value for value in row] for row in originals[name]
        )


def test_write_overwrites_existing_output_only_on_success(spark, tmp_path):
    path = str(tmp_path / "aisles.csv")
    csv_files.write_csv(create_local_dataframe(spark, [(1, "old")], AISLE_SCHEMA), path)
    csv_files.write_csv(create_local_dataframe(spark, [(2, "new")], AISLE_SCHEMA), path)
    with pytest.raises(Exception, match="broken"):
        csv_files.write_csv(
            spark.range(1).selectExpr("id", "string(raise_error('broken')) AS aisle"),
            path,
        )
    assert collect_sorted(csv_files.read_typed(spark, path, AISLE_SCHEMA)) == [
        (2, "new")
    ]


def test_write_interrupted_between_renames_keeps_new_output(spark, tmp_path):
    path = str(tmp_path / "aisles.csv")
    original_move = files.move

    def fail_on_final_rename(spark, source, target):
        if target == path:
            raise InterruptedError
        original_move(spark, source, target)

    csv_files.write_csv(create_local_dataframe(spark, [(1, "old")], AISLE_SCHEMA), path)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "move", fail_on_final_rename)
        csv_files.write_csv(
            create_local_dataframe(spark, [(2, "new")], AISLE_SCHEMA), path
        )
    assert collect_sorted(csv_files.read_typed(spark, path, AISLE_SCHEMA)) == [
        (2, "new")
    ]
    csv_files.write_csv(
        create_local_dataframe(spark, [(3, "newest")], AISLE_SCHEMA), path
    )
    assert collect_sorted(csv_files.read_typed(spark, path, AISLE_SCHEMA)) == [
        (3, "newest")
    ]


def test_columns_resolve_by_name_despite_case_bom_and_crlf(spark, csv_file):
    path = csv_file(
        '\N{BYTE ORDER MARK}AISLE,extra,"Aisle_ID"\r\n007,x,1\r\n\r\n"",y,2\r\n'
    )
    assert collect_sorted(csv_files.read_typed(spark, path, AISLE_SCHEMA)) == [
        (1, "007"),
        (2, None),
    ]


def test_reads_compressed_files(spark, tmp_path):
    path = tmp_path / "aisles.csv.gz"
    path.write_bytes(gzip.compress(b"aisle,aisle_id\nsoap,4\n"))
    assert collect_sorted(csv_files.read_typed(spark, str(path), AISLE_SCHEMA)) == [
        (4, "soap")
    ]


@pytest.mark.parametrize("record", ["1", "1,a,", ",a", "1.5,a", "aisle_id,aisle", " "])
def test_malformed_record_raises_even_on_count(
    spark, csv_file, split_small_files, record
):
    with pytest.raises(PySparkException, match="bad record"):
        csv_files.read_typed(
            spark, csv_file(f"aisle_id,aisle\n7,fine\n{record}\n"), AISLE_SCHEMA
        ).count()


@pytest.mark.parametrize("text", ["", "aisle_id\n1\n", "aisle_id,aisle,AISLE\n1,a,b\n"])
def test_rejects_invalid_header(spark, csv_file, text):
    with pytest.raises(csv_files.MalformedFileError):
        csv_files.read_typed(spark, csv_file(text), AISLE_SCHEMA)


def test_rejects_part_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "part-1").write_text("aisle_id,aisle\n1,2\n")
    (tmp_path / "part-2").write_text("aisle,aisle_id\n3,4\n")
    with pytest.raises(Exception, match="header does not conform"):
        csv_files.read_typed(spark, str(tmp_path), AISLE_SCHEMA).collect()


def test_large_file_is_split_across_partitions(spark, csv_file, split_small_files):
    df = csv_files.read_typed(
        spark, csv_file("aisle_id,aisle\n" + '1,"a, ""b"""\n' * 500), AISLE_SCHEMA
    )
    assert df.rdd.getNumPartitions() > 4
    assert collect_sorted(df) == [(1, 'a, "b"')] * 500


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_large_multiline_file_is_split_across_partitions(
    spark, tmp_path, split_small_files, line_end
):
    expected = list(enumerate([None, "a\n2,b", '"\n"', *EDGE_CASE_STRINGS[:-1]] * 20))
    with open(tmp_path / "aisles.csv", "w", newline="", encoding="utf-8-sig") as file:
        csv.writer(
            file, lineterminator=line_end, quoting=csv.QUOTE_NONNUMERIC
        ).writerows([AISLE_SCHEMA.names, *expected])
    df = csv_files.read_typed(spark, file.name, AISLE_SCHEMA)
    assert collect_sorted(df) == expected
    assert len(df.inputFiles()) > 4


def test_unescaped_quotes_near_multiline_fields_are_read_literally(
    spark, csv_file, split_small_files
):
    df = csv_files.read_typed(
        spark,
        csv_file("aisle_id,aisle\n" + '1,9" pie\n2,"a\nb"\n3,12" pie\n' * 200),
        AISLE_SCHEMA,
    )
    assert collect_sorted(df) == sorted(
        [(1, '9" pie'), (2, "a\nb"), (3, '12" pie')] * 200
    )
    assert len(df.inputFiles()) > 4


def test_field_can_span_splits_and_unclosed_quote_corrupts_remaining_lines(
    spark, csv_file, split_small_files
):
    long_name = "7,seven\n" * 500
    file = csv_files.open_csv(
        spark, csv_file(f'aisle_id,aisle\n1,"{long_name}"\n2,"b"c\n3,c\n4,"{long_name}')
    )
    assert collect_sorted(file.aligned()) == [("1", long_name, None), ("3", "c", None)]
    assert file.rows.count() == 503


def csv_texts(line_breaks: str):
    unquoted = st.text('a"\\# \x1f', max_size=3).map(lambda text: text.lstrip('"'))
    quoted = st.text(f'a",{line_breaks}', max_size=4).map(
        lambda text: '"' + text.replace('"', '""') + '"'
    )
    record = st.lists(unquoted | quoted, max_size=3).map(",".join)
    if not line_breaks:
        record = record.map(lambda text: text if text.strip() else "")
    terminated_record = st.tuples(
        record, st.sampled_from(["\n", "\n", "\r\n", "\r"])
    ).map("".join)
    return st.lists(terminated_record, min_size=400, max_size=400).map("".join)


@pytest.mark.parametrize(
    "line_breaks", ["", "\r\n"], ids=["one line per record", "quoted line breaks"]
)
@settings(
    max_examples=3,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(data=st.data())
def test_both_readers_match_stdlib_csv_reader(
    spark, csv_file, split_small_files, line_breaks, data
):
    mixed_line_endings = f'1,"a{line_breaks}b"\r\n1,a\r\n1,a\n2,b\n1,a\r2,b\n'
    text = "one,two\r\n" + mixed_line_endings + data.draw(csv_texts(line_breaks))
    path = csv_file(text)
    expected = [
        record for record in csv.reader(io.StringIO(text, newline="")) if record
    ][1:]
    assert lines_are_records(spark, path) == (not line_breaks)
    records_df = read_records(spark, [path]).filter("NOT is_header")
    rows_df = csv_files.open_csv(spark, path).rows
    assert sorted(record.fields for record in records_df.collect()) == sorted(expected)
    actual = [
        None if corrupt_record else [one or "", two or ""]
        for one, two, corrupt_record in rows_df.collect()
    ]
    assert sorted(actual, key=str) == sorted(
        (record if len(record) == 2 else None for record in expected), key=str
    )


def test_multiline_part_files_require_matching_headers(
    spark, tmp_path, split_small_files
):
    (tmp_path / "part-1").write_text('aisle_id,aisle\n1,"a\nb"\n')
    (tmp_path / "part-2").write_text("AISLE_ID,Aisle\n2,c\n")
    assert collect_sorted(csv_files.read_typed(spark, str(tmp_path), AISLE_SCHEMA)) == [
        (1, "a\nb"),
        (2, "c"),
    ]
    (tmp_path / "part-3").write_text("aisle,aisle_id\n3,4\n")
    with pytest.raises(PySparkException, match="bad record"):
        csv_files.read_typed(spark, str(tmp_path), AISLE_SCHEMA).collect()


def test_schema_inference_scans_whole_file_and_applies_overrides(spark, csv_file):
    path = csv_file("id,Hour,gap,note,blank\n" + "1,08,7,1,\n" * 2000 + "2,09,7.5,x,\n")
    df = csv_files.read_inferred(spark, path, {"hour": "string"})
    assert dict(df.dtypes) == {
        "id": "bigint",
        "hour": "string",
        "gap": "double",
        "note": "string",
        "blank": "string",
    }
    assert collect_sorted(df.distinct()) == [
        (1, "08", 7.0, "1", None),
        (2, "09", 7.5, "x", None),
    ]
    assert csv_files.read_inferred(spark, csv_file("only.text\nx\n")).count() == 1


def test_empty_field_in_inferred_integer_column_is_null(spark, csv_file):
    assert collect_sorted(
        csv_files.read_inferred(spark, csv_file("order_id,gap\n1,\n2,7\n"))
    ) == [(1, None), (2, 7)]


def test_duplicate_and_empty_column_names_are_profiled_by_position(spark, tmp_path):
    archive = {
        "source_files": [(1, "f", "x.csv", "Note,note,")],
        "source_records": [(1, 1, "1,a,"), (2, 1, ",b,.5")],
    }
    assert [
        row[2:]
        for row in collect_sorted(
            csv_scan_inferred(spark, write_tables(tmp_path, archive))
        )
    ] == [
        (1, "note", "bigint", 1, 1),
        (2, "note", "string", 2, 0),
        (3, "", "double", 1, 1),
    ]


def test_rejected_archive_files_are_returned_and_logged(spark, odd_dir, caplog):
    _, rejected = scan_archived_files(Dataset(spark, odd_dir), "orders.csv")
    assert rejected == ["export_3"]
    assert "export_3/orders.csv" in caplog.text
