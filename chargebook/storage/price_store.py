"""Storage for the tidy table: zstd Parquet, partitioned by load and source file.

Alongside its ``prices``, each load writes a small ``ledger`` with a row for every attempted file
and the row count per file and payer. Reloading a file supersedes its earlier rows because readers
use its latest load; stored data is never modified.

Compaction rewrites all current rows as a single load in a new data folder. Later loads are
appended to that folder, and everything older is ignored.
"""

from collections.abc import Iterable
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    first,
    format_string,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StringType, StructType

from chargebook.errors import JobError
from chargebook.operators.joins import MaterialisedFrame
from chargebook.operators.partitions import min_run
from chargebook.schema import TIDY_COLUMNS, TIDY_SCHEMA
from chargebook.session import temporary_settings
from chargebook.storage.folders import (
    VersionedFolder,
    exists,
    resolve_local_path,
    staged,
    write_parquet,
)
from chargebook.storage.run_reports import RunReports
from chargebook.storage.small_files import read_folders, write_partitioned_lazily

# Version suffix that marks a compaction.
_COMPACTED = "-compacted"
# Partition by a hash because file names can contain any character.
_FILE_ID = "xxhash64(source_file)"
_PRICES = StructType([*TIDY_SCHEMA.fields]).add("file_id", "long")
# Spark's built-in reader handles up to this many folders cheaply, however small their files are.
_FEW_FILES = 1000
_COUNTED = ("source_file", "payer_name")
_LEDGER = (
    StructType()
    .add("source_file", "string")
    .add("payer_name", "string")
    .add("n_rows", "long")
    .add("failure", "string")
    .add("unknown_columns", ArrayType(StringType()))
)

_WHILE_WRITING = {
    # Concurrent writers let a task with one or two source files skip sorting its rows.
    "spark.sql.maxConcurrentOutputFileWriters": "3",
    # File creation is expensive regardless of size, so avoid coalescing small partitions.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    # The JVM does not JIT-compile larger methods, which a long list of payer rules would generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


@dataclass(frozen=True)
class Load:
    """The result of a load: the number of price rows written and the ledger."""

    n_rows: int
    ledger: DataFrame

    def __add__(self, other: "Load") -> "Load":
        return Load(self.n_rows + other.n_rows, self.ledger.unionByName(other.ledger))

    def files(self, *extra_aggs: Column) -> DataFrame:
        """Aggregate ``n_rows``, ``failure``, ``unknown_columns`` and ``extra_aggs`` per file."""
        return self.ledger.groupBy("source_file").agg(
            expr("nvl(sum(n_rows), 0) AS n_rows"),
            expr(
                "if(sum(n_rows) > 0, NULL, nvl(max(failure), 'no_prices')) AS failure"
            ),
            first("unknown_columns", ignorenulls=True).alias("unknown_columns"),
            *extra_aggs,
        )

    def failures(self) -> DataFrame:
        """Return ``source_file`` and ``failure`` for files that produced no prices."""
        return (
            self.files().where("failure IS NOT NULL").select("source_file", "failure")
        )


def gathered(prices: DataFrame) -> DataFrame:
    """Rebalance by source file, keeping a small file in one partition and splitting huge ones."""
    return prices.hint("rebalance", "source_file")


class PriceStore:
    """A tidy table under ``root`` in which each source file is written atomically."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self.reports = RunReports(spark, f"{root}/reports")
        self.spark = spark
        self._folder = VersionedFolder(spark, root)
        self._last_listing: tuple[list[str], DataFrame] | None = None

    def has_loads(self) -> bool:
        """Return whether any load has been committed."""
        return any(self._folder.newest_first())

    def add(
        self,
        prices: DataFrame,
        attempted_files: DataFrame | None = None,
        in_place: bool = False,
        unbroken: bool = False,
    ) -> Load:
        """Write ``prices``, replacing all earlier rows from the same source files.

        ``attempted_files`` lists the input files, with ``failure`` and ``unknown_columns``. Files
        that produced no prices are recorded as failed and keep their existing rows.
        Set ``in_place`` to skip the shuffle when prices are already clustered by source file.
        Also set ``unbroken`` to skip the sort when rows from different files rarely interleave.
        """
        return self._add(prices, attempted_files, in_place, in_place and unbroken)

    def compact(self) -> list[str]:
        """Compact the table so that its ``data_folder`` contains only current rows.

        Rows are copied, so an interruption cannot lose data. Nothing is deleted: the returned list
        contains the obsolete data folders, which are no longer part of the table.
        """
        loads = self._loads()
        if not loads:
            raise JobError(
                f"No prices are stored at {self.root}. Parse some price files first."
            )
        if len(self._folder.attempts(_get_data_table_name(loads))) > 1:
            self._add(self.read(), None, in_place=True, ending=_COMPACTED)
        tables = set(self._folder.tables()) - {_get_data_table_name(self._loads())}
        return sorted(
            f"{self._folder.root}/{name}"
            for name in tables
            if name.startswith("prices")
        )

    def data_folder(self) -> str:
        """Return the price data folder. After ``compact``, any Parquet reader can use it."""
        return f"{self._folder.root}/{_get_data_table_name(self._loads())}"

    def read(self) -> DataFrame:
        """Read the tidy table, using the latest load that produced rows for each source file."""
        loads = self._loads()
        if loads and (
            path := resolve_local_path(
                self.spark, f"{self.root}/{_get_data_table_name(loads)}"
            )
        ):
            files = self._current_files(loads)
            n_files, n_rows = files.agg(count("*"), F.sum("n_rows")).first()
            if n_files > _FEW_FILES and n_rows < n_files * min_run(self.spark):
                return _read_versioned_prices(files, path, n_rows)
        read_fn = self._newest_prices if len(loads) > 1 else self._prices
        return read_fn(_get_data_table_name(loads), loads).select(*TIDY_COLUMNS)

    def for_several_scans(self, *columns: str) -> AbstractContextManager[DataFrame]:
        """Prepare the given columns for repeated scans, valid only inside the ``with`` block.

        Opening a small file costs more than reading it, so a table of small files is scanned once
        and staged as a few large ones.
        """
        prices = self.read().select(*columns)
        files = (
            self._stored(self._loads()).groupBy("version", "source_file").sum("n_rows")
        )
        avg_rows = files.agg(avg("sum(n_rows)")).first()[0] or 0
        return (
            staged(prices)
            if 0 < avg_rows < min_run(self.spark)
            else nullcontext(prices)
        )

    def stored_files(self) -> DataFrame:
        """Return each ``source_file`` that has stored rows, reading only the ledger."""
        return self._stored(self._loads()).select("source_file").distinct()

    def _add(
        self,
        prices: DataFrame,
        attempted_files: DataFrame | None,
        in_place: bool,
        unbroken: bool = False,
        ending: str = "",
    ) -> Load:
        metrics = Observation()
        with (
            self._folder.new_version(ending=ending) as version,
            temporary_settings(prices.sparkSession, _WHILE_WRITING),
        ):
            written_df = self._written(prices, version, in_place, unbroken)
            ledger = written_df.groupBy(*_COUNTED).agg(count("*").alias("n_rows"))
            if attempted_files is not None:
                attempts = attempted_files.select(
                    "source_file", "failure", "unknown_columns"
                )
                ledger = ledger.unionByName(attempts, allowMissingColumns=True)
            ledger = ledger.observe(metrics, expr("nvl(sum(n_rows), 0) AS n_rows"))
            write_parquet(ledger, self._folder.path("ledger", version))
        return Load(
            metrics.get["n_rows"], self._folder.read("ledger", _LEDGER, [version])
        )

    def _written(
        self, prices: DataFrame, version: str, in_place: bool, unbroken: bool
    ) -> DataFrame:
        """Return each price's file and payer. Evaluate the result to ensure the write completes."""
        table = _get_data_table_name(
            _get_versions_since_compaction([version, *reversed(self._loads())])
        )
        folder = self._folder.path(table, version)
        prices = prices.select(*TIDY_COLUMNS)
        by_file = (prices if in_place else gathered(prices)).withColumn(
            "file_id", expr(_FILE_ID)
        )
        if (unbroken or not in_place) and (
            path := resolve_local_path(self.spark, folder)
        ):
            return write_partitioned_lazily(
                by_file, path, "file_id", _COUNTED, unbroken
            )
        write_parquet(by_file, folder, "file_id")
        return self._prices(table, [version]).select(*_COUNTED)

    def _stored(self, versions: list[str]) -> DataFrame:
        return self._folder.read("ledger", _LEDGER, versions).where("n_rows > 0")

    def _current_files(self, versions: list[str]) -> DataFrame:
        """Return each ``source_file`` with the ``version`` and ``n_rows`` of its latest load."""
        file_versions = self._stored(versions).groupBy("source_file", "version")
        row_counts = file_versions.agg(F.sum("n_rows").alias("n_rows")).groupBy(
            "source_file"
        )
        latest_df = row_counts.agg(F.max(struct("version", "n_rows")).alias("newest"))
        return latest_df.select("source_file", "newest.*")

    def _loads(self) -> list[str]:
        return _get_versions_since_compaction(self._folder.newest_first())

    def _newest_prices(self, table: str, versions: list[str]) -> DataFrame:
        """Read current prices, skipping fully superseded loads and pruning stale partitions."""
        latest_version = F.max("version").over(Window.partitionBy("source_file"))
        loaded_files = (
            self._stored(versions).select("source_file", "version").distinct()
        )
        file_versions = MaterialisedFrame(
            loaded_files.withColumn("newest", latest_version)
        )
        is_fully_current = dict(
            file_versions.rows.groupBy("version")
            .agg(
                expr("every(version = newest)"),
                expr("any(version = newest) AS is_used"),
            )
            .where("is_used")
            .drop("is_used")
            .collect()
        )
        prices = self._prices(table, sorted(is_fully_current))
        if all(is_fully_current.values()):
            return prices
        current_df = file_versions.where("version = newest").for_join()
        folders = current_df.selectExpr(
            "source_file", f"xxhash64(version, {_FILE_ID}) AS folder"
        )
        keyed_prices = prices.withColumn("folder", xxhash64("version", "file_id"))
        return keyed_prices.join(folders, ["folder", "source_file"], "left_semi")

    def _prices(self, table: str, versions: list[str]) -> DataFrame:
        """Read versions, listing the many per-file folders only once, with one task per core."""
        if self._last_listing is None or self._last_listing[0] != versions:
            parallelism = str(self.spark.sparkContext.defaultParallelism)
            conf = {
                "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism
            }
            with temporary_settings(self.spark, conf):
                self._last_listing = versions, self._folder.read(
                    table, _PRICES, versions
                )
        return self._last_listing[1]


def _read_versioned_prices(files: DataFrame, data_path: str, n_rows: int) -> DataFrame:
    """Read each ``source_file`` at its ``version`` without listing any other folder."""
    folder = format_string(
        "%s/version=%s/file_id=%s", lit(data_path), "version", "file_id"
    )
    files_with_id = files.withColumn("file_id", expr(_FILE_ID))
    folders = files_with_id.select(
        folder.alias("folder"), col("source_file").alias("label")
    )
    # Filter by name, since a hash collision puts two source files in the same folder.
    return (
        read_folders(folders, TIDY_SCHEMA, n_rows)
        .where("source_file <=> label")
        .drop("label")
    )


def _get_versions_since_compaction(versions_desc: Iterable[str]) -> list[str]:
    """Return the latest compaction and all later load versions, oldest first."""
    loads = []
    for version in versions_desc:
        loads.append(version)
        if version.endswith(_COMPACTED):
            break
    return loads[::-1]


def _get_data_table_name(loads: list[str]) -> str:
    """Return the data folder name, given the loads since the latest compaction."""
    return f"prices-{loads[0]}" if loads and loads[0].endswith(_COMPACTED) else "prices"


def read_prices(spark: SparkSession, location: str) -> DataFrame:
    """Read the tidy table from a price store or any Parquet file or folder with its columns."""
    store = PriceStore(spark, location)
    if store.has_loads():
        return store.read()
    if not exists(spark, location) or exists(spark, f"{location}/prices"):
        raise JobError(
            f"No prices are stored at {location}. Parse some price files first."
        )
    return spark.read.schema(TIDY_SCHEMA).parquet(location).select(*TIDY_COLUMNS)
