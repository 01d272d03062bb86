"""Tests for the price store under repeated, forced and interrupted loads."""

from types import SimpleNamespace
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit

from chargebook.errors import JobError
from chargebook.operators.joins import BROADCAST_SETTING
from chargebook.operators.partitions import MIN_RUN_SETTING
from chargebook.parsing.unpivot import map_columns
from chargebook.plans import parse, queries
from chargebook.plans.history import get_run_history, rank_unrecognised_payers
from chargebook.plans.parse import parse_files, parse_json_files, store_mapped_files
from chargebook.plans.reporting import run_sql
from chargebook.schema import TIDY_COLUMNS
from chargebook.session import CHECKPOINT_SETTING, new_work_dir, get_checkpoint_dir
from chargebook.sources.price_files import (
    DownloadedFiles,
    RecordTableFiles,
    read_record_table_files,
)
from chargebook.storage import price_store
from chargebook.storage.price_store import PriceStore, read_prices
from chargebook.storage.small_files import write_partitioned_lazily
from chargebook.streaming.queries import stream_parse_files
from tests.building import (
    TALL_FILE,
    WIDE_FILE,
    with_read_counter,
    raw_files,
    records,
    table,
)
from tests.comparing import assert_same_rows, executed_plan


def count_rows_per_file(store: PriceStore) -> dict:
    return dict(store.read().groupBy("source_file").count().collect())


def make_prices(spark, *file_names: str):
    return table(spark, "charges", [{"source_file": name} for name in file_names])


def make_numbered_prices(spark, n_rows: int, file_expr: str):
    """Build rows priced at ``id``, one partition per core; ``file_expr`` is SQL over ``id``."""
    ids_df = spark.range(n_rows, numPartitions=spark.sparkContext.defaultParallelism)
    df = ids_df.selectExpr(
        f"string({file_expr}) AS source_file", "double(id) AS rate_dollar"
    )
    missing_fields = table(spark, "charges", [{}]).drop(*df.columns).schema
    null_columns = {
        field.name: lit(None).cast(field.dataType) for field in missing_fields
    }
    return df.withColumns(null_columns).select(*TIDY_COLUMNS)


def fail_after(step):
    def call_then_interrupt(*args, **kwargs):
        step(*args, **kwargs)
        raise KeyboardInterrupt

    return call_then_interrupt


def test_writes_separate_zstd_parquet_files_per_source_file(spark, tmp_path):
    names = ("a.csv", "A.csv", "a.zip", "", "007", "é/=%:[*", "x" * 400)
    store = PriceStore(spark, str(tmp_path))
    assert store.add(make_prices(spark, *names, "a.csv")).n_rows == len(names) + 1
    assert_same_rows(store.read(), make_prices(spark, *names, "a.csv"))

    parts = [pq.ParquetFile(path) for path in tmp_path.glob("prices/*/*/*.parquet")]
    assert sorted(
        part.read()["source_file"].unique().to_pylist() for part in parts
    ) == sorted([name] for name in names)
    assert {tuple(part.schema.names) for part in parts} == {TIDY_COLUMNS}
    assert {part.metadata.row_group(0).column(0).compression for part in parts} == {
        "ZSTD"
    }


def test_interrupted_load_is_not_committed(spark, tmp_path, monkeypatch):
    store = PriceStore(spark, str(tmp_path))
    original_write = price_store.write_parquet

    def run_interrupted_load():
        def write_then_interrupt(*args):
            original_write(*args)
            raise KeyboardInterrupt

        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(price_store, "write_parquet", write_then_interrupt)
            store.add(make_prices(spark, "a.csv", "a.csv", "b.csv"))

    run_interrupted_load()
    with pytest.raises(JobError, match="No prices are stored"):
        read_prices(spark, str(tmp_path))

    store.add(make_prices(spark, "a.csv"))
    run_interrupted_load()
    assert count_rows_per_file(store) == {"a.csv": 1}
    assert_same_rows(store.stored_files(), [("a.csv",)])


@pytest.mark.parametrize("in_place", [False, True])
def test_task_retries_do_not_drop_or_duplicate_prices(spark, tmp_path, in_place):
    def fail_first_attempt(batches):
        for i, batch in enumerate(batches):
            if i == 2 and TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("A failure made up for the test.")
            yield batch

    df = make_prices(spark, "a.csv", "b.csv").selectExpr(
        "*", "explode(sequence(1, 50000))"
    )
    store = PriceStore(spark, str(tmp_path))
    load = store.add(df.mapInArrow(fail_first_attempt, df.schema), in_place=in_place)
    assert load.n_rows == 100_000
    assert count_rows_per_file(store) == {"a.csv": 50_000, "b.csv": 50_000}


def test_counts_rows_of_small_files_without_rereading_output(
    spark, tmp_path, monkeypatch
):
    store = PriceStore(spark, f"file://{tmp_path}/a store")
    monkeypatch.setattr(store, "_prices", Mock(wraps=store._prices))
    downloads_df = raw_files(spark, {"tall.csv": TALL_FILE, "wide.csv": WIDE_FILE})
    assert parse_files(DownloadedFiles(downloads_df), store).n_rows == 21
    store._prices.assert_not_called()
    assert count_rows_per_file(store) == {"tall.csv": 7, "wide.csv": 14}


def test_small_file_writer_writes_each_row_once_after_task_retry(
    spark, tmp_path, setting
):
    def fail_first_attempt(batches):
        for i, batch in enumerate(batches):
            if i == 30 and TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("A failure made up for the test.")
            yield batch

    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    df = spark.range(0, 1000, numPartitions=2).selectExpr(
        "id", "int(id % 3 - 1) AS key"
    )
    written_df = write_partitioned_lazily(df, f"{tmp_path}/rows", "key", ["id"])
    assert_same_rows(
        written_df.mapInArrow(fail_first_attempt, written_df.schema), df.select("id")
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/rows"), df)


def test_imports_table_clustered_by_file_without_shuffle_or_rereading(
    spark, tmp_path, monkeypatch
):
    df = make_numbered_prices(spark, 40_000, "id DIV 3000")
    store = PriceStore(spark, str(tmp_path))
    with monkeypatch.context() as patch:
        patch.setattr(store, "_prices", Mock(side_effect=AssertionError))
        patch.setattr(price_store, "gathered", Mock(side_effect=AssertionError))
        load = parse.import_prices(df, store)
    counts_df = df.groupBy("source_file").count()
    assert_same_rows(load.files().select("source_file", "n_rows"), counts_df)
    assert_same_rows(store.read(), df)


def test_unsorted_rows_are_written_once_when_retry_changes_order(
    spark, tmp_path, setting
):
    def reorder_first_attempt(batches):
        batches = list(batches)
        yield from (
            batches
            if TaskContext.get().attemptNumber()
            else batches[::2] + batches[1::2]
        )

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("A failure made up for the test.")

    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    key_expr = "int(if(id % 50 = 3, 0, id DIV 30 % 4 - 1)) AS key"
    df = spark.range(0, 400, numPartitions=2).selectExpr("id", key_expr)
    reordered_df = df.mapInArrow(reorder_first_attempt, df.schema)
    written_df = write_partitioned_lazily(
        reordered_df, f"{tmp_path}/rows", "key", ["id"], unbroken=True
    )
    assert_same_rows(
        written_df.mapInArrow(fail_first_attempt, written_df.schema), df.select("id")
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/rows"), df)
    assert len(list(tmp_path.glob("rows/*/*"))) == 2 * 4


def test_small_files_share_one_load_even_if_column_maps_exceed_broadcast_limit(
    spark, tmp_path, monkeypatch, setting
):
    setting(BROADCAST_SETTING, 1)
    monkeypatch.setattr(parse, "_FEWEST_FILES_PER_LOAD", 1)
    store = PriceStore(spark, str(tmp_path))
    downloads_df = raw_files(spark, {"tall.csv": TALL_FILE, "wide.csv": WIDE_FILE})
    parse_files(DownloadedFiles(downloads_df), store)
    assert len(list(tmp_path.glob("ledger/*"))) == 1
    assert count_rows_per_file(store) == {"tall.csv": 7, "wide.csv": 14}


def test_incremental_load_adds_new_files_and_retries_failed_files(spark, tmp_path):
    store = PriceStore(spark, str(tmp_path))
    store.add(make_prices(spark, "stored.csv"))
    contents = {
        "stored.csv": TALL_FILE,
        "new.csv": WIDE_FILE,
        "mended.csv": "nothing yet",
    }

    load = parse_files(RecordTableFiles(records(spark, contents)), store)
    assert_same_rows(
        load.files(),
        [
            ("new.csv", 14, None, ["ledger|east|wing"]),
            ("mended.csv", 0, "no_header", []),
        ],
    )
    assert_same_rows(
        rank_unrecognised_payers(store.reports.read()), [(1, "Birch Mutual", 4)]
    )

    corrected_files = RecordTableFiles(
        records(spark, contents | {"mended.csv": TALL_FILE})
    )
    assert [parse_files(corrected_files, store).n_rows for _ in range(2)] == [7, 0]
    assert count_rows_per_file(store) == {
        "stored.csv": 1,
        "new.csv": 14,
        "mended.csv": 7,
    }


def test_restart_keeps_committed_files(spark, tmp_path, monkeypatch):
    files = RecordTableFiles(
        records(spark, dict.fromkeys(("a.csv", "b.csv", "c.csv"), TALL_FILE))
    )
    store = PriceStore(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(store, "add", fail_after(store.add))
        store_mapped_files(files, map_columns(files), store, files_per_load=2)

    assert parse_files(files, store).n_rows == 7
    assert count_rows_per_file(store) == {"a.csv": 7, "b.csv": 7, "c.csv": 7}


def test_batched_loads_do_not_increase_record_reads(spark, tmp_path):
    contents = {f"{i}.csv": TALL_FILE for i in range(10)}
    read_counts = {}
    for batch_size in (10, 1):
        df, read_counter = with_read_counter(records(spark, contents))
        files = RecordTableFiles(df)
        store = PriceStore(spark, f"{tmp_path}/{batch_size}")
        store_mapped_files(files, map_columns(files), store, files_per_load=batch_size)
        assert count_rows_per_file(store) == dict.fromkeys(contents, 7)
        read_counts[batch_size] = read_counter.value
    assert read_counts[1] <= read_counts[10]


def test_every_run_persists_full_report_regardless_of_log_level(spark, tmp_path):
    invalid = {f"{i}.{ext}": "nothing" for i in range(40) for ext in ("csv", "json")}
    downloads_df = raw_files(
        spark, invalid | {"wide.csv": WIDE_FILE, "stored.csv": TALL_FILE}
    )
    store = PriceStore(spark, str(tmp_path))
    store.add(make_prices(spark, "stored.csv"))
    parse_files(DownloadedFiles(downloads_df), store)
    parse_json_files(downloads_df, store)

    def make_expected_rows(run_no: int, ext: str, *outcome) -> list[tuple]:
        return [
            (run_no, name, *outcome, 0, None, None)
            for name in invalid
            if name.endswith(ext)
        ]

    assert_same_rows(
        get_run_history(store.reports.read()),
        [
            (1, "wide.csv", "parsed", None, 14, ["ledger|east|wing"], ["Birch Mutual"]),
            (1, "stored.csv", "skipped", None, 0, None, None),
            *make_expected_rows(1, "csv", "failed", "no_header"),
            *make_expected_rows(1, "json", "ignored", None),
            *make_expected_rows(2, "json", "failed", "invalid_json"),
        ],
    )


def test_run_history_does_not_read_stored_prices(run_on, monkeypatch):
    monkeypatch.setattr(PriceStore, "_prices", Mock(side_effect=AssertionError))
    downloads = [{"file_name": "wide.csv", "content": WIDE_FILE.encode()}]
    assert_same_rows(
        run_on(queries.parse_run_history, charges=[{}], raw_files=downloads),
        [
            (1, "wide.csv", "parsed", None, 14, ["ledger|east|wing"], ["Birch Mutual"]),
            (2, "wide.csv", "skipped", None, 0, None, None),
        ],
    )


def test_stream_reads_stored_prices_only_for_final_result(run_on, monkeypatch):
    prices_spy = Mock(wraps=PriceStore._prices)
    monkeypatch.setattr(PriceStore, "_prices", lambda *args: prices_spy(*args))
    downloads = [{"file_name": "tall.csv", "content": TALL_FILE.encode()}]
    assert run_on(stream_parse_files, raw_files=downloads).count() == 7
    assert prices_spy.call_count == 1


def test_stream_with_many_small_files_lists_them_only_on_executors(run_on):
    names = [f"{i}.csv" for i in range(1100)]
    downloads = [{"file_name": name, "content": TALL_FILE.encode()} for name in names]
    prices_df = run_on(stream_parse_files, raw_files=downloads)
    assert not [path for path in prices_df.inputFiles() if "/prices/" in path]
    assert_same_rows(
        prices_df.groupBy("source_file").count(), [(name, 7) for name in names]
    )


def test_small_file_arrow_reader_matches_native_scan(spark, tmp_path, monkeypatch):
    store = PriceStore(spark, f"file://{tmp_path}/a 100% store/")
    store.add(make_prices(spark, "a.csv", "b.csv", "b.csv", "", "é/=%:[*"))
    store.add(
        make_prices(spark, "a.csv", "a.csv").withColumn("code", lit("1")), in_place=True
    )
    store.add(make_numbered_prices(spark, 400, "'c.csv'"), in_place=True)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(
            price_store, "write_parquet", fail_after(price_store.write_parquet)
        )
        store.add(make_prices(spark, "b.csv", "d.csv"))
    for partition_dir in tmp_path.glob("*/prices/*/file_id=*"):
        (partition_dir / ".attempt-0-0").write_bytes(
            b"an unfinished file, made up for the test"
        )

    native_df = store.read()
    monkeypatch.setattr(price_store, "_FEW_FILES", 0)
    assert "MapInArrow" in executed_plan(store.read())
    assert store.read().schema == native_df.schema
    assert_same_rows(store.read(), native_df)
    store.compact()
    assert_same_rows(store.read(), native_df)


def test_external_readers_see_only_current_rows_after_compaction(
    spark, tmp_path, monkeypatch
):
    def read_with_pyarrow() -> list[str]:
        return sorted(pq.read_table(store.data_folder())["source_file"].to_pylist())

    store = PriceStore(spark, str(tmp_path))
    store.add(make_prices(spark, "a.csv", "b.csv", "b.csv"))
    store.add(make_prices(spark, "a.csv"))
    expected = ["a.csv", "b.csv", "b.csv"]
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(
            price_store, "write_parquet", fail_after(price_store.write_parquet)
        )
        store.compact()
    assert (
        sorted(r.source_file for r in store.read().collect())
        == expected
        != read_with_pyarrow()
    )

    obsolete_dirs = store.compact()
    assert read_with_pyarrow() == expected
    assert len(obsolete_dirs) == 2 and store.compact() == obsolete_dirs

    files = RecordTableFiles(records(spark, {"a.csv": TALL_FILE}))
    assert [parse_files(files, store, force).n_rows for force in (False, True)] == [
        0,
        7,
    ]
    assert count_rows_per_file(store) == {"a.csv": 7, "b.csv": 2}
    store.compact()
    assert read_with_pyarrow() == ["a.csv"] * 7 + ["b.csv"] * 2


def test_force_replaces_only_selected_files_that_yield_prices(spark, tmp_path):
    contents = {
        "Alder-1.csv": TALL_FILE,
        "alder-2.csv": "spoilt",
        "birch.csv": TALL_FILE,
    }
    store = PriceStore(spark, str(tmp_path))
    store.add(make_prices(spark, *contents))
    original_files = {path: path.read_bytes() for path in tmp_path.rglob("*.parquet")}

    parse_files(
        RecordTableFiles(records(spark, contents)), store, force=True, only="ALDER"
    )

    assert count_rows_per_file(store) == {
        "Alder-1.csv": 7,
        "alder-2.csv": 1,
        "birch.csv": 1,
    }
    assert all(path.read_bytes() == data for path, data in original_files.items())


def test_in_place_write_matches_shuffled_write(
    spark, small_tables, tmp_path, monkeypatch, setting
):
    shuffled_store = PriceStore(spark, f"{tmp_path}/gathered")
    parse_files(read_record_table_files(spark, small_tables), shuffled_store)
    setting(MIN_RUN_SETTING, 1)
    stores = {
        clustered: PriceStore(spark, f"{tmp_path}/{clustered}")
        for clustered in (True, False)
    }
    for clustered, store in stores.items():
        monkeypatch.setattr(parse, "lies_in_runs", Mock(return_value=clustered))
        parse_files(read_record_table_files(spark, small_tables), store)
        assert_same_rows(store.read(), shuffled_store.read())


@pytest.mark.parametrize(("min_rows", "is_copied"), [(1000, True), (1, False)])
def test_only_small_files_are_copied_for_repeated_scans(
    spark, tmp_path, setting, min_rows, is_copied
):
    setting(MIN_RUN_SETTING, min_rows)
    names = [f"{i}.csv" for i in range(20)]
    store = PriceStore(spark, str(tmp_path))
    store.add(make_prices(spark, *names))
    with store.for_several_scans("source_file") as prices_df:
        assert (len(prices_df.inputFiles()) < len(names)) == is_copied
        assert_same_rows(prices_df, [(name,) for name in names])
    assert count_rows_per_file(store) == dict.fromkeys(names, 1)


def test_superseded_files_are_never_read(spark, tmp_path):
    store = PriceStore(spark, str(tmp_path))
    store.add(make_prices(spark, "a.csv", "b.csv"))
    store.add(make_prices(spark, "a.csv", "a.csv"))
    for part in tmp_path.glob("prices/*/*/*.parquet"):
        if "a.csv" in pq.ParquetFile(part).read()["source_file"].to_pylist():
            part.write_bytes(b"deliberately damaged for the test")
    store.add(make_prices(spark, "a.csv", "a.csv", "a.csv"))
    assert count_rows_per_file(store) == {"a.csv": 3, "b.csv": 1}


def test_sql_on_reloaded_store_uses_predicate_pushdown_and_column_pruning(
    spark, tmp_path
):
    store = PriceStore(spark, str(tmp_path))
    store.add(make_prices(spark, "a.csv", "b.csv"))
    store.add(make_prices(spark, "a.csv"))
    plan = executed_plan(
        run_sql(store.read(), "SELECT rate_dollar FROM charges WHERE code = '1'")
    )
    assert "EqualTo(code,1)" in plan
    assert (
        "ReadSchema: struct<code:string,rate_dollar:double,source_file:string>" in plan
    )


def test_work_dirs_are_under_configured_checkpoint_dir(spark):
    assert new_work_dir(spark, "x").startswith(spark.conf.get(CHECKPOINT_SETTING))


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(JobError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
