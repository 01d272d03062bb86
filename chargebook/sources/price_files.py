"""Collections of CSV price files, backed by either downloads or a table of records.

Both implement the same interface, so a single parser handles them.
"""

import copy
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from chargebook.functions.files import has_suffix, is_accepted
from chargebook.functions.text import contains_ignoring_case
from chargebook.operators.joins import MaterialisedFrame, null_safe_join
from chargebook.operators.partitions import lies_in_runs, spread
from chargebook.operators.portions import in_portions
from chargebook.sources.csv_records import (
    read_all_records,
    read_leading_records,
    read_file_heads,
)
from chargebook.sources.raw_files import inspect_archives
from chargebook.sources.tables import read_table

# Number of leading records in which a price file's metadata and header appear.
FILE_HEAD_RECORD_COUNT = 6

_RECORD_KEY = ("source_file", "record_no")


class PriceFiles(ABC):
    """A collection of price files keyed by name, backed by the DataFrame ``rows``."""

    name_column: str

    def __init__(self, rows: DataFrame):
        self.rows = self._scan = rows

    @abstractmethod
    def openings(self) -> DataFrame:
        """Return one row per ``source_file`` with its ``opening`` records and ``unreadable`` reason.

        Only one of ``size_bytes`` and ``file_length`` (the record count) may be available.
        """

    @abstractmethod
    def records(self) -> DataFrame:
        """Return all records as ``source_file``, ``record_no`` and ``record_text``."""

    @abstractmethod
    def leading_records(self, limits: DataFrame) -> DataFrame:
        """Return the first ``n_records`` records of each ``source_file`` in ``limits``."""

    @abstractmethod
    def longer_than(self, limits: DataFrame) -> DataFrame:
        """Return each ``source_file`` in ``limits`` that has more than ``n_records`` records.

        ``limits`` must include the ``file_length`` column from ``openings``.
        """

    def lie_in_runs(self) -> bool:
        """Return whether records are clustered by file, with few files per partition."""
        return True

    def damaged(self, candidates: DataFrame) -> DataFrame:
        """Return the ``source_file`` of each candidate that cannot be read to the end."""
        return candidates.select("source_file").limit(0)

    def ignored(self) -> DataFrame:
        """Return the ``source_file`` of each input that is not a CSV price file."""
        return self.names().limit(0)

    def names(self) -> DataFrame:
        """Return the distinct file names as ``source_file``."""
        return self.rows.select(col(self.name_column).alias("source_file")).distinct()

    def named_like(self, substring: str | None) -> Self:
        """Filter to files whose name contains ``substring``, ignoring case; keep all if unset."""
        if not substring:
            return self
        return self._narrowed_to(
            self.rows.where(contains_ignoring_case(self.name_column, substring))
        )

    def among(self, file_names: DataFrame) -> Self:
        """Keep only the files listed in the ``source_file`` column of ``file_names``."""
        return self._narrowed_to(
            self._joined(file_names.select("source_file"), "left_semi")
        )

    def apart_from(self, file_names: DataFrame) -> Self:
        """Exclude the files listed in the ``source_file`` column of ``file_names``."""
        return self._narrowed_to(
            self._joined(file_names.select("source_file"), "left_anti")
        )

    @contextmanager
    def in_portions(self, upper_bounds: Sequence[str]) -> Iterator[list[Self]]:
        """Split the files into batches by name range, reading each row once.

        There is one batch per name in ``upper_bounds``, plus one for the files after the last.
        """
        with in_portions(self.rows, self.name_column, upper_bounds) as batches:
            yield [type(self)(rows) for rows in batches] if upper_bounds else [self]

    def _joined(self, lookup: DataFrame, how: str = "inner") -> DataFrame:
        lookup = lookup.withColumnRenamed("source_file", self.name_column)
        return null_safe_join(self.rows, lookup, [self.name_column], how)

    def _narrowed_to(self, rows: DataFrame) -> Self:
        subset = copy.copy(self)
        subset.rows = rows
        return subset


class DownloadedFiles(PriceFiles):
    """The CSV, text and zip files in a DataFrame of raw files."""

    name_column = "file_name"

    def __init__(self, rows: DataFrame):
        super().__init__(rows.where(is_accepted("file_name")))
        self._others = rows.where(~is_accepted("file_name"))

    def openings(self) -> DataFrame:
        file_heads = read_file_heads(self.rows, FILE_HEAD_RECORD_COUNT)
        # Shuffle these few rows once so later steps that group headers by file reuse the partitioning.
        return file_heads.selectExpr("*", "bigint(NULL) AS file_length").repartition(
            "source_file"
        )

    def records(self) -> DataFrame:
        records = read_all_records(self.rows)
        has_content = "content" in self.rows.columns
        return (
            spread(records, *_RECORD_KEY, scan=self._scan) if has_content else records
        )

    def leading_records(self, limits: DataFrame) -> DataFrame:
        return read_leading_records(self._joined(limits))

    def longer_than(self, limits: DataFrame) -> DataFrame:
        with_lookahead = self.leading_records(
            limits.withColumn("n_records", col("n_records") + 1)
        )
        over_limit = null_safe_join(with_lookahead, limits, ["source_file"]).where(
            "record_no = n_records"
        )
        return over_limit.select("source_file")

    def damaged(self, candidates: DataFrame) -> DataFrame:
        archives = MaterialisedFrame(
            candidates.select("source_file").where(has_suffix("source_file", "zip"))
        )
        if not archives.n_rows:
            return archives.rows
        inspected = inspect_archives(self.among(archives.for_join()).rows)
        return inspected.where("status = 'bad_zip'").selectExpr(
            "file_name AS source_file"
        )

    def ignored(self) -> DataFrame:
        return self._others.selectExpr("file_name AS source_file")


class RecordTableFiles(PriceFiles):
    """Files stored as rows of ``source_file``, ``record_no`` and ``record_text``, in any order."""

    name_column = "source_file"

    def openings(self) -> DataFrame:
        head_records = self.rows.where(col("record_no") < FILE_HEAD_RECORD_COUNT)
        pivot_sql = ", ".join(
            f"max(if(record_no = {record_no}, record_text, NULL))"
            for record_no in range(FILE_HEAD_RECORD_COUNT)
        )
        # The union with the record counts also keeps files whose first records are missing.
        record_counts = self.rows.groupBy("source_file").agg(
            expr("max(record_no) + 1 AS file_length")
        )
        return (
            head_records.unionByName(record_counts, allowMissingColumns=True)
            .groupBy("source_file")
            .agg(
                expr(f"array({pivot_sql}) AS opening"),
                F.max("file_length").alias("file_length"),
            )
            .selectExpr("*", "string(NULL) AS unreadable", "bigint(NULL) AS size_bytes")
        )

    def records(self) -> DataFrame:
        return spread(self.rows, *_RECORD_KEY, scan=self._scan)

    def leading_records(self, limits: DataFrame) -> DataFrame:
        # Inline the maximum limit as a literal so that the filter is pushed down to the scan.
        max_limit = limits.agg(F.max("n_records")).first()[0] or 0
        leading = self._joined(limits).where(
            f"record_no < {max_limit} AND record_no < n_records"
        )
        return spread(leading.select(*self.rows.columns), *_RECORD_KEY, scan=self._scan)

    def longer_than(self, limits: DataFrame) -> DataFrame:
        return limits.where("file_length > n_records").select("source_file")

    def lie_in_runs(self) -> bool:
        return lies_in_runs(self.rows, "source_file")


def read_downloaded_files(spark: SparkSession, tables_folder: str) -> DownloadedFiles:
    """Read the price files in the ``raw_files`` table."""
    return DownloadedFiles(read_table(spark, tables_folder, "raw_files"))


def read_record_table_files(
    spark: SparkSession, tables_folder: str
) -> RecordTableFiles:
    """Read the price files in the ``mrf_records`` table."""
    return RecordTableFiles(read_table(spark, tables_folder, "mrf_records"))
