"""Tests for reading price files, using Python's CSV and JSON parsers as the reference."""

import io
import json
import random
import zipfile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, spark_partition_id, transform

from chargebook.functions.csv_text import is_blank_record, split_cells, split_records
from chargebook.operators.partitions import MIN_RUN_SETTING
from chargebook.parsing.inspection import (
    compute_file_profiles,
    find_files_without_prices,
    list_zip_members,
)
from chargebook.plans.parse import parse_files, read_json_files
from chargebook.sources import csv_records, file_streams, json_records
from chargebook.sources.csv_records import read_all_records
from chargebook.sources.file_streams import read_records, scan_range
from chargebook.sources.json_records import ITEMS_FIELD, read_fields
from chargebook.sources.price_files import DownloadedFiles
from chargebook.sources.raw_files import (
    BYTES_PER_TASK_SETTING,
    compute_file_digests,
    list_files,
)
from chargebook.storage.price_store import PriceStore
from tests.building import (
    TALL_FILE,
    WIDE_FILE,
    parse_csv_rows,
    make_download_folder,
    evaluate,
    raw_files,
    read_csv_parts,
    zipped,
)
from tests.comparing import assert_same_rows

TEXT_STRATEGY = st.text(alphabet='aé ,"\\\r\n', max_size=40)
JSON_STRATEGY = st.recursive(
    st.none()
    | st.booleans()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(TEXT_STRATEGY, children, max_size=3),
    max_leaves=8,
)


def random_csv(rng: random.Random, n_records: int) -> str:
    """Generate well-formed CSV covering quoting, whitespace and line-ending edge cases."""

    def random_cell() -> str:
        if rng.random() < 0.4:
            parts = rng.choices(
                ["a", "é", " ", ",", '""', "\n", "\r\n", "\\"], k=rng.randrange(6)
            )
            return f'"{"".join(parts)}"'
        return rng.choice(["", " ", "\xa0", "x", '4" nail', ' "y"', "z\\"])

    return "".join(
        ",".join(random_cell() for _ in range(rng.randrange(5)))
        + rng.choice(["\n", "\r\n", "\r"])
        for _ in range(n_records)
    )


@settings(database=None, max_examples=500, deadline=None)
@given(TEXT_STRATEGY, st.integers(1, 50))
def test_record_boundaries_match_stdlib_csv(text, chunk_size):
    records = read_records(io.BytesIO(text.encode()), chunk_size)
    assert [
        parse_csv_rows(record)[0] if record else [] for record in records
    ] == parse_csv_rows(text)


@settings(database=None, max_examples=500, deadline=None)
@given(TEXT_STRATEGY, st.integers(1, 9))
def test_byte_ranges_count_each_record_once(text, range_size):
    content = text.encode()
    in_quotes = False
    n_records = 0
    for start in range(0, len(content), range_size):
        scan = scan_range(io.BytesIO(content), start, start + range_size)[in_quotes]
        in_quotes = scan["in_quotes"]
        n_records = n_records + scan["n_records"]
    assert n_records == len(parse_csv_rows(text))


@settings(database=None, max_examples=300, deadline=None)
@given(
    st.lists(JSON_STRATEGY, max_size=4),
    JSON_STRATEGY,
    st.sampled_from([None, 1]),
    st.integers(1, 40),
)
def test_json_items_are_parsed_across_buffer_boundaries(
    items, metadata, indent, chunk_size
):
    text = json.dumps(
        {"before": metadata, ITEMS_FIELD: items, "after": metadata}, indent=indent
    )
    fields = read_fields(io.BytesIO(text.encode()), chunk_size)
    expected = [
        ("before", metadata),
        *((ITEMS_FIELD, item) for item in items),
        ("after", metadata),
    ]
    assert [(name, json.loads(value)) for name, value in fields] == expected


def test_json_validation_matches_stdlib_json():
    def is_valid(parse, text: str) -> bool:
        try:
            return isinstance(parse(text), dict)
        except ValueError:
            return False

    valid_json = json.dumps(
        {"a": -1.5e30, ITEMS_FIELD: [{"b": [None]}, "é", 20], "c": {}}
    )
    # Intentionally corrupted: truncated, or with one character deleted or replaced.
    texts = [valid_json[:pos] for pos in range(len(valid_json))] + [
        valid_json[:pos] + replacement + valid_json[pos + 1 :]
        for pos in range(len(valid_json) + 1)
        for replacement in ("", *',:"[]{}1 ')
    ]
    for text in texts:
        accepted = is_valid(
            lambda text: dict(read_fields(io.BytesIO(text.encode()), 4)), text
        )
        assert accepted == is_valid(json.loads, text), text


def test_cells_match_stdlib_csv(spark):
    rng = random.Random(3)
    texts = [random_csv(rng, 6) for _ in range(300)] + ["", "a", '"a"b,c']
    cells = evaluate(
        spark, lambda text: transform(split_records(text), split_cells), texts
    )
    assert cells == [parse_csv_rows(text) for text in texts]
    blank_flags = evaluate(
        spark, lambda text: transform(split_records(text), is_blank_record), texts
    )
    assert blank_flags == [[not "".join(row).strip() for row in rows] for rows in cells]


def test_cells_have_no_length_limit(spark):
    long_text = 'x",\n' * 100_000
    text = 'a,"' + long_text.replace('"', '""') + '"' + ",b" * 30_000
    (rows,) = evaluate(
        spark, lambda text: transform(split_records(text), split_cells), [text]
    )
    assert rows == [["a", long_text, *["b"] * 30_000]]


def test_splitting_large_file_across_tasks_preserves_records(spark, setting, tmp_path):
    rng = random.Random(4)
    # Intentionally corrupted: a byte-order mark followed by invalid UTF-8.
    content = b'\xef\xbb\xbf"a\n",\xff\xe2\x82\n' + random_csv(rng, 300).encode()
    content += b'"' + b"one cell across ranges\n" * 80 + b'",end'
    files = {
        "large.csv": content,
        "small.csv": "a,b",
        "large.zip": zipped({"x.csv": "c\nd"}),
    }
    setting(BYTES_PER_TASK_SETTING, 500)
    split_df = read_all_records(
        list_files(spark, make_download_folder(tmp_path, files))
    )
    assert_same_rows(split_df, read_all_records(raw_files(spark, files)))

    large_df = split_df.where("source_file = 'large.csv'").withColumn(
        "task", spark_partition_id()
    )
    rows = large_df.select(
        "record_no", "task", split_cells(col("record_text"))
    ).collect()
    assert [row[2] for row in sorted(rows)] == parse_csv_rows(
        content.decode("utf-8-sig", "replace")
    )
    assert len({row.task for row in rows}) > 5


def test_large_archive_records_are_repartitioned(spark, setting, tmp_path):
    setting(BYTES_PER_TASK_SETTING, 500)
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    folder = make_download_folder(
        tmp_path, {"large.zip": zipped({"a.csv": "a,b\n" * 400})}
    )
    records_df = DownloadedFiles(list_files(spark, folder)).records()
    partition_sizes = dict(
        records_df.groupBy(spark_partition_id()).count().collect()
    ).values()
    assert sum(partition_sizes) == 400 and max(partition_sizes) < 200


def test_file_is_skipped_when_unclosed_quote_exceeds_record_limit(
    spark, setting, tmp_path, monkeypatch
):
    for module in (csv_records, file_streams):
        monkeypatch.setattr(module, "MAX_RECORD_BYTES", 2000)
    setting(BYTES_PER_TASK_SETTING, 500)
    # Intentionally corrupted: the quote is never closed.
    malformed_csv = 'a\n"b\n' + "c\n" * 5000
    files = {
        "a.csv": malformed_csv,
        "b.zip": zipped({"a.csv": malformed_csv}),
        "whole.csv": "c\n" * 5000,
    }
    records_df = read_all_records(
        list_files(spark, make_download_folder(tmp_path, files))
    )
    assert_same_rows(records_df.groupBy("source_file").count(), [("whole.csv", 5000)])


def test_digests_match_for_folder_and_table_sources(spark, tmp_path):
    files = {".hidden": "a,b", "_x [1] 100%.csv": "x" * 9000, "empty": ""}
    files["a.zip"] = zipped({"a": ""})
    listing_df = list_files(spark, make_download_folder(tmp_path, files))
    assert_same_rows(
        compute_file_digests(listing_df), compute_file_digests(raw_files(spark, files))
    )


def test_selects_price_file_from_archive_members(spark):
    entries = {
        "notes.txt": "a",
        "out/": "",
        "out/Standard_Charges.CSV": "abc",
        "standardcharges.csv": "",
    }
    files = {
        "named.ZIP": zipped(entries),
        "first.zip": zipped({"logo.svg": "", "b.txt": "ab", "a.csv": ""}),
        "none.zip": zipped({"logo.svg": ""}),
        "cut.zip": zipped(entries)[:60],
        "not_a_zip.csv": zipped(entries),
    }
    members = [name for name in entries if name != "out/"]
    expected = [
        ("named.ZIP", "ok", members, "out/Standard_Charges.CSV", 3),
        ("first.zip", "ok", ["logo.svg", "b.txt", "a.csv"], "b.txt", 2),
        ("none.zip", "no_csv_member", ["logo.svg"], None, None),
        ("cut.zip", "bad_zip", None, None, None),
    ]
    assert_same_rows(list_zip_members(raw_files(spark, files)), expected)


@pytest.mark.parametrize("in_folder", [False, True])
def test_reports_failure_reason_for_each_file_without_prices(
    spark, tmp_path, in_folder
):
    long_file = TALL_FILE + TALL_FILE.splitlines(keepends=True)[-1] * 500 + "last"
    # Intentionally corrupted: one archive well past the header, the other in its compressed data.
    bad_crc_zip = zipped({"a.csv": long_file}, zipfile.ZIP_STORED).replace(
        b"last", b"lost"
    )
    bad_stream_zip = zipped({"a.csv": TALL_FILE}, zipfile.ZIP_BZIP2).replace(
        b"BZh", b"???"
    )
    files = {
        "good.csv": TALL_FILE,
        "late_damage.zip": bad_crc_zip,
        "bad_stream.zip": bad_stream_zip,
        "pictures.zip": zipped({"logo.svg": ""}),
        "empty.csv": "",
        "late_header.csv": "\n" * 4 + TALL_FILE,
        "menu.txt": "description,code\nTea,1",
        "no_data.csv": "description,code|1,standard_charge|gross\nTea,1,N/A",
        "ignored.json": "",
    }
    folder = make_download_folder(tmp_path, files)
    files_df = list_files(spark, folder) if in_folder else raw_files(spark, files)
    failures_df = find_files_without_prices(DownloadedFiles(files_df)).select(
        "file_name", "reason"
    )
    assert dict(failures_df.collect()) == {
        "late_damage.zip": "bad_zip",
        "bad_stream.zip": "bad_zip",
        "pictures.zip": "no_csv_member",
        "empty.csv": "no_header",
        "late_header.csv": "no_header",
        "menu.txt": "unknown_layout",
        "no_data.csv": "no_prices",
    }


@pytest.mark.parametrize("bytes_per_task", [5000, 64 << 20])
def test_all_jobs_detect_corruption_at_end_of_archive(
    spark, setting, tmp_path, bytes_per_task
):
    setting(BYTES_PER_TASK_SETTING, bytes_per_task)
    valid_zip = zipped(
        {"a.csv": TALL_FILE + "\n" * 40_000 + "last"}, zipfile.ZIP_STORED
    )
    # Intentionally corrupted: bad.zip fails its CRC check.
    files_df = raw_files(
        spark, {"whole.zip": valid_zip, "bad.zip": valid_zip.replace(b"last", b"lost")}
    )
    files = DownloadedFiles(files_df)
    store = PriceStore(spark, str(tmp_path))
    parse_files(files, store)
    report_df = store.reports.read().select("file_name", "reason", "n_rows")
    assert_same_rows(report_df, [("whole.zip", None, 7), ("bad.zip", "bad_zip", 0)])
    for result, status in (
        (list_zip_members(files_df), "bad_zip"),
        (compute_file_profiles(files), "failed"),
    ):
        statuses_df = result.select("file_name", "status")
        assert_same_rows(statuses_df, [("whole.zip", "ok"), ("bad.zip", status)])


@pytest.fixture
def bytes_read(spark, monkeypatch):
    """Return an accumulator that counts the bytes tasks read from raw files."""
    accumulator = spark.sparkContext.accumulator(0)

    class CountingStream(io.BytesIO):
        def read(self, size=-1):
            data = super().read(size)
            accumulator.add(len(data))
            return data

        read1 = read

    for module in (csv_records, file_streams, json_records):
        monkeypatch.setattr(
            module, "open_bytes", lambda file: CountingStream(file["content"])
        )
    return accumulator


def test_large_archive_is_extracted_once_and_inspected_without_full_read(
    spark, setting, tmp_path, bytes_read
):
    setting(BYTES_PER_TASK_SETTING, 100_000)
    archive = zipped(
        {"a.csv": TALL_FILE + (" " * 999 + "\n") * 1000}, zipfile.ZIP_STORED
    )
    files = DownloadedFiles(raw_files(spark, {"a.zip": archive}))
    assert files.openings().first().opening[0].startswith("hospital_name")
    assert 0 < bytes_read.value < len(archive) / 20
    assert parse_files(files, PriceStore(spark, str(tmp_path))).n_rows == 7
    assert bytes_read.value < 1.1 * len(archive)


@pytest.mark.parametrize("min_run", [1, 1_000_000])
def test_uncompressed_tall_and_wide_files_are_read_once(
    spark, setting, tmp_path, bytes_read, min_run
):
    setting(MIN_RUN_SETTING, min_run)
    blank_lines = (" " * 999 + "\n") * 500
    files = {"tall.csv": TALL_FILE + blank_lines, "wide.csv": WIDE_FILE + blank_lines}
    downloads = DownloadedFiles(raw_files(spark, files).repartition(9))
    assert parse_files(downloads, PriceStore(spark, str(tmp_path))).n_rows == 21
    assert bytes_read.value == pytest.approx(sum(map(len, files.values())), rel=0.1)


def test_json_files_are_read_once_and_all_invalid_files_are_reported(
    spark, tmp_path, bytes_read
):
    item = {"code_information": [{"code": "1"}], "standard_charges": [{"minimum": 5}]}
    invalid_files = {f"{i}.json": "{" for i in range(40)}
    files = invalid_files | {"valid.json": json.dumps({ITEMS_FIELD: [item] * 100})}
    assert (
        read_json_files(raw_files(spark, files), str(tmp_path / "report")).count()
        == 100
    )
    assert bytes_read.value == sum(map(len, files.values()))
    _, report_rows = read_csv_parts(tmp_path / "report")
    assert_same_rows(report_rows, [(name, "invalid_json") for name in invalid_files])
