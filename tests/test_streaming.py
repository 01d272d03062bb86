"""Streaming tests that append input and rerun queries to cover batches, restarts and replays."""

from datetime import date, timedelta

from pyspark.sql.functions import count

from chargebook.sources.tables import stream_table
from chargebook.storage.folders import VersionedFolder
from chargebook.storage.price_store import PriceStore
from chargebook.storage.shelves import BucketedTable
from chargebook.streaming import queries
from chargebook.streaming.tables import UpsertTable
from tests.building import (
    NOON,
    TALL_FILE,
    WIDE_FILE,
    make_file_rows,
    append_parquet_file,
    zipped,
)
from tests.comparing import assert_same_rows

WEEKS_EARLIER = NOON - timedelta(days=20, hours=11)


def delete_last_commit(root) -> None:
    """Simulate a crash after the last batch is written but before its checkpoint commit."""
    commits_dir = root / "stream" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def run_two_batches_with_replay(
    spark, folder, query, table_name: str, batch1: list[dict], batch2: list[dict]
):
    """Run the first batch, replay it, run the second batch and return the final table."""
    root = folder / "output"
    append_parquet_file(spark, folder, table_name, batch1)
    query(spark, str(folder), str(root))
    delete_last_commit(root)
    append_parquet_file(spark, folder, table_name, batch2)
    return query(spark, str(folder), str(root))


def test_redelivered_responses_are_deduplicated(spark, tmp_path):
    batch1 = [{"response_id": 1, "body": "x"}]
    batch2 = [
        *batch1,
        {"response_id": 2, "body": "y"},
        {"response_id": 3, "status": None},
    ]
    query = queries.stream_discovery_health
    result = run_two_batches_with_replay(
        spark, tmp_path, query, "pointer_responses", batch1, batch2
    )
    day = NOON.date()
    assert_same_rows(
        result, [(day, "answered", 2, 1, NOON), (day, "error", 1, 1, NOON)]
    )


def test_batch_reads_only_buckets_matching_its_keys(spark):
    prices_df = spark.range(2000).selectExpr("id % 200 AS hospital", "id AS price")
    bucketed_table = BucketedTable(prices_df, "hospital", bytes_per_shelf=3000)
    hospitals = [
        row.hospital
        for row in bucketed_table.rows_for(prices_df.where("price = 7")).collect()
    ]
    assert hospitals.count(7) == 10 and len(hospitals) < 250


def test_only_changed_days_are_rewritten(spark, tmp_path):
    batch1 = [{"response_id": 1, "fetched_at": WEEKS_EARLIER}, {"response_id": 2}]
    batch2 = [{"response_id": 3, "domain": "b.example"}]
    query = queries.stream_discovery_health
    assert (
        run_two_batches_with_replay(
            spark, tmp_path, query, "pointer_responses", batch1, batch2
        ).count()
        == 2
    )
    last_batch_df = spark.read.parquet(str(max((tmp_path / "output/rows").iterdir())))
    assert_same_rows(last_batch_df, [(NOON.date(), "empty", 2, 2, NOON)])


def test_files_are_ingested_exactly_once_and_failures_are_recorded(spark, tmp_path):
    batch1 = make_file_rows({"a.csv": WIDE_FILE, "cut.zip": "PK"})
    batch2 = make_file_rows(
        {"b.zip": zipped({"b.csv": TALL_FILE}), ".c.csv": TALL_FILE}
    )
    query = queries.stream_parse_files
    result = run_two_batches_with_replay(
        spark, tmp_path, query, "raw_files", batch1, batch2
    )
    assert_same_rows(
        result.groupBy("source_file").count(), [("a.csv", 14), ("b.zip", 7)]
    )
    failures_df = (
        PriceStore(spark, str(tmp_path / "output"))
        .reports.read()
        .where("outcome = 'failed'")
    )
    assert_same_rows(
        failures_df.select("file_name", "reason").distinct(), [("cut.zip", "bad_zip")]
    )


def test_snapshots_limit_versions_merged_on_read(spark, tmp_path):
    for code in "abac":
        append_parquet_file(spark, tmp_path, "tall_rows", [{"code_1": code}])
    stream_df = stream_table(spark, str(tmp_path), "tall_rows", files_per_batch=1)
    counts_df = stream_df.groupBy("code_1").agg(count("*").alias("n"))
    result = UpsertTable(
        counts_df, str(tmp_path / "output"), ["code_1"], snapshot_every=2
    ).update()
    assert_same_rows(result, [("a", 2), ("b", 1), ("c", 1)])
    assert len({path.rpartition("/")[0] for path in result.inputFiles()}) == 2


def test_stream_resumes_without_listing_old_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("chargebook.storage.folders.COMMITS_PER_PAGE", 2)
    for code in "abacb":
        append_parquet_file(spark, tmp_path, "tall_rows", [{"code_1": code}])
    stream_df = stream_table(spark, str(tmp_path), "tall_rows", files_per_batch=1)
    root = str(tmp_path / "output")
    counts_df = stream_df.groupBy("code_1").count()
    table = UpsertTable(counts_df, root, ["code_1"], snapshot_every=3)
    table.update()

    listed_dirs = set()
    original_names_in = VersionedFolder._names_in

    def spy_names_in(folder: VersionedFolder, name: str) -> list[str]:
        listed_dirs.add(name)
        return original_names_in(folder, name)

    monkeypatch.setattr(VersionedFolder, "_names_in", spy_names_in)
    delete_last_commit(tmp_path / "output")
    append_parquet_file(spark, tmp_path, "tall_rows", [{"code_1": "a"}])
    assert_same_rows(table.update(), [("a", 3), ("b", 2), ("c", 1)])
    assert listed_dirs == {"", "commits-00000001", "commits-00000002"}
    assert [int(name[:10]) for name in VersionedFolder(spark, root).versions()] == [
        *range(6)
    ]
