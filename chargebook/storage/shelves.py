"""Hash bucketing for a large static table, so each small batch reads only the buckets it needs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from chargebook.operators.joins import MaterialisedFrame
from chargebook.session import new_work_dir
from chargebook.storage.folders import write_parquet

BYTES_PER_BUCKET = 32 << 20
_MAX_BUCKETS = 1 << 16


class BucketedTable:
    """A table written once to the shared folder, partitioned into buckets by a hash of ``key``."""

    def __init__(
        self, rows: DataFrame, key: str, bytes_per_shelf: int = BYTES_PER_BUCKET
    ):
        spark = rows.sparkSession
        materialised = MaterialisedFrame(rows)
        n_buckets = min(materialised.size_bytes // bytes_per_shelf + 1, _MAX_BUCKETS)
        self._shelf = pmod(xxhash64(key), lit(n_buckets))
        bucketed_df = materialised.rows.withColumn("shelf", self._shelf)
        folder = new_work_dir(spark, "shelves")
        write_parquet(bucketed_df.hint("rebalance", "shelf"), folder, "shelf")
        self._rows = spark.read.schema(bucketed_df.schema).parquet(folder)

    def rows_for(self, batch_df: DataFrame) -> DataFrame:
        """Return all rows in the buckets for the keys in ``batch_df``, pruning other buckets."""
        buckets = [
            bucket for (bucket,) in batch_df.select(self._shelf).distinct().collect()
        ]
        return self._rows.where(col("shelf").isin(buckets)).drop("shelf")
