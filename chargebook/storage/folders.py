"""Versioned folders and staging folders on any file system that Spark can write to."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from chargebook.errors import JobError
from chargebook.session import new_work_dir

# On local disks Hadoop writes a checksum file next to every file. That doubles the cost of small
# files, duplicates Parquet's own checksums, and makes a CSV unreadable once it is edited.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
# Small row groups let many tasks read one task's output, and light compression keeps split size
# proportional to the work needed to process it.
_STAGING_WRITE_OPTIONS = {"compression": "snappy", "parquet.block.size": str(2 << 20)}

COMMITS_PER_PAGE = 256


def _hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop FileSystem and Path for a location, using the session's credentials."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    fs, path = _hadoop_path(spark, location)
    return fs.exists(path)


def resolve_local_path(spark: SparkSession, location: str) -> str | None:
    """Return the absolute path if ``location`` is on a local or mounted disk, else ``None``."""
    fs, path = _hadoop_path(spark, location)
    uri = fs.makeQualified(path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def require_path_absent(spark: SparkSession, location: str) -> None:
    """Raise ``JobError`` if ``location`` already exists, since outputs are never overwritten."""
    if exists(spark, location):
        raise JobError(f"{location} already exists. Name a new folder for the output.")


def create_writer(rows: DataFrame, location: str) -> DataFrameWriter:
    """Create a writer for ``rows`` targeting a location that must not exist yet."""
    require_path_absent(rows.sparkSession, location)
    fs, _ = _hadoop_path(rows.sparkSession, location)
    options = _NO_CHECKSUM_OPTIONS if fs.getUri().getScheme() == "file" else {}
    return rows.write.options(path=location, **options)


def write_parquet(rows: DataFrame, location: str, *partition_by: str) -> None:
    """Write zstd Parquet to a location that must not exist yet."""
    create_writer(rows, location).partitionBy(*partition_by).save(
        format="parquet", compression="zstd"
    )


@contextmanager
def staged(rows: DataFrame, *partition_by: str) -> Iterator[DataFrame]:
    """Stage ``rows`` as Parquet in the shared folder, yield the copy, and delete it on exit."""
    spark = rows.sparkSession
    folder = new_work_dir(spark, "staged")
    try:
        create_writer(rows, folder).partitionBy(*partition_by).save(
            format="parquet", **_STAGING_WRITE_OPTIONS
        )
        yield spark.read.schema(rows.schema).parquet(folder)
    finally:
        fs, path = _hadoop_path(spark, folder)
        fs.delete(path, True)


class VersionedFolder:
    """Append-only tables whose versions are committed atomically.

    A writer populates ``<root>/<table>/version=<version>`` for any number of tables, then creates
    the empty commit marker ``<root>/commits/<version>``. Readers see only committed versions, so
    partial output from an interrupted run is ignored and nothing has to be deleted or renamed.

    The commit log is paginated: ``commits`` is the first page and ``commits-<n>`` are later ones.
    This finds the latest versions without listing the full history of a long-running stream.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> list[str]:
        """Return the committed versions, oldest first."""
        return sorted(self.newest_first())

    def newest_first(self) -> Iterator[str]:
        """Yield the committed versions, newest first, listing each commit log page lazily."""
        # A root without a commit log could be an arbitrary table with far too many files to list.
        folders = self.tables() if exists(self.spark, f"{self.root}/commits") else []
        for page in reversed(folders):
            if page.partition("-")[0] == "commits":
                yield from (
                    name for name in reversed(self._names_in(page)) if name[0].isdigit()
                )

    def tables(self) -> list[str]:
        """List the folder names under the root."""
        return self._names_in("")

    def attempts(self, table: str) -> list[str]:
        """List the versions that have a folder in ``table``, including uncommitted ones."""
        return [name.removeprefix("version=") for name in self._names_in(table)]

    def next_number(self) -> int:
        """Return the latest committed version number plus one, or 0 if there are no commits."""
        latest = next(self.newest_first(), None)
        return int(latest.partition("-")[0]) + 1 if latest else 0

    @contextmanager
    def new_version(self, number: int | None = None, ending: str = "") -> Iterator[str]:
        """Yield a unique version ID and commit it if the block exits without an error."""
        number = self.next_number() if number is None else number
        version = f"{number:010d}-{uuid.uuid4().hex[:12]}{ending}"
        yield version
        page_index = number // COMMITS_PER_PAGE
        page = f"commits-{page_index:08d}" if page_index else "commits"
        fs, marker = _hadoop_path(self.spark, f"{self.root}/{page}/{version}")
        fs.create(marker, False).close()

    def path(self, table: str, version: str) -> str:
        """Return the folder for one version of a table."""
        return f"{self.root}/{table}/version={version}"

    def read(
        self, table: str, schema: StructType, versions: Sequence[str]
    ) -> DataFrame:
        """Read the given versions of a Parquet table, adding the ``version`` partition column."""
        schema = StructType([*schema.fields, StructField("version", StringType())])
        if not versions:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.root}/{table}"
        )
        return reader.parquet(*(self.path(table, version) for version in versions))

    def _names_in(self, folder: str) -> list[str]:
        fs, path = _hadoop_path(self.spark, f"{self.root}/{folder}")
        entries = fs.listStatus(path) if fs.exists(path) else []
        return sorted(entry.getPath().getName() for entry in entries)
