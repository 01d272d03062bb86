"""Sample each hospital's first prices in reading order, parsing only as much as needed.

A record's prices never depend on later records, so reading can stop once a sample is full. Fewer
records are read from wider files, and the next file is opened only if the current one is known to
be too small. Hospitals with incomplete samples are retried with higher file and record limits.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, greatest, lit, size, zeroifnull

from chargebook.operators.joins import MaterialisedFrame, materialise_lookup
from chargebook.parsing.unpivot import READING_ORDER, unpivot
from chargebook.schema import TIDY_COLUMNS
from chargebook.session import checkpoint, checkpoint_with_metrics, temporary_settings
from chargebook.sources.price_files import PriceFiles

# One pass is enough if every record has a price and one in this many price cells is populated.
_SPARSENESS = 4
_GROWTH = 32
_EARLY_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def sample_prices_per_hospital(
    files: PriceFiles, maps: MaterialisedFrame, per_hospital: int
) -> DataFrame:
    """Return ``position`` and tidy columns for each hospital's first prices, in file name order."""
    # The per-hospital windows process only one row per file, regardless of its number of prices.
    hospital_window = Window.partitionBy("hospital_name").orderBy("source_file")
    width = greatest(size("price_columns"), lit(_SPARSENESS))
    n_cells = col("file_length") * width
    pending = maps.rows.where("failure IS NULL").select(
        *("hospital_name", "source_file", "header_no", "file_length"),
        width.alias("width"),
        F.row_number().over(hospital_window).alias("file_no"),
        (F.sum(n_cells).over(hospital_window) - n_cells).alias("cells_before"),
    )
    samples, scale = [], 1
    while True:
        cell_budget = _SPARSENESS * scale * per_hospital
        should_read = expr(
            f"(file_no <= {scale} OR cells_before < {cell_budget}) IS TRUE"
        )
        record_limit = expr(f"header_no + 1 + ceil({cell_budget} / width) AS n_records")
        read_limits = materialise_lookup(
            pending.where(should_read).select(
                "source_file", "file_length", record_limit
            )
        )
        prices = _take_first_prices_per_file(
            files.leading_records(read_limits), maps, per_hospital
        )
        unfinished_files = (
            pending.where(~should_read)
            .select("source_file")
            .union(files.longer_than(read_limits))
        )
        progress, metrics = checkpoint_with_metrics(
            _compute_sample_progress(pending, prices, unfinished_files, per_hospital),
            short=count_if("is_short"),
        )
        offsets = progress.where("NOT is_short").select("source_file", "offset")
        samples.append(prices.join(offsets, "source_file"))
        if not metrics.get("short"):
            break
        pending = progress.where("is_short").select(*pending.columns)
        scale = scale * _GROWTH

    position = col("offset") + col("number")
    sample = reduce(DataFrame.union, samples).where(position <= per_hospital)
    return sample.select(position.cast("int").alias("position"), *TIDY_COLUMNS)


def _take_first_prices_per_file(
    records: DataFrame, maps: MaterialisedFrame, wanted: int
) -> DataFrame:
    """Return each file's first ``wanted`` prices, with their row number in ``number``."""
    row_number = F.row_number().over(
        Window.partitionBy("source_file").orderBy(*READING_ORDER)
    )
    prices = unpivot(records, maps).withColumn("number", row_number)
    # Up to this threshold, Spark applies the window group limit in each task before the shuffle.
    with temporary_settings(prices.sparkSession, {_EARLY_LIMIT_SETTING: str(wanted)}):
        return checkpoint(prices.where(col("number") <= wanted))


def _compute_sample_progress(
    files: DataFrame, prices: DataFrame, unfinished_files: DataFrame, wanted: int
) -> DataFrame:
    """Compute each file's ``offset`` in its hospital's sample and the hospital's ``is_short`` flag.

    The flag is set if the running price count is below ``wanted`` at any file with unread records.
    """
    hospital_window = Window.partitionBy("hospital_name")
    running_count = zeroifnull(
        F.sum("count").over(hospital_window.orderBy("source_file"))
    )
    n_gaps = count_if(col("goes_on") & (col("so_far") < wanted)).over(hospital_window)
    return (
        files.join(prices.groupBy("source_file").count(), "source_file", "left")
        .join(unfinished_files.withColumn("goes_on", lit(True)), "source_file", "left")
        .withColumn("so_far", running_count)
        .withColumn("offset", col("so_far") - zeroifnull("count"))
        .withColumn("is_short", n_gaps > 0)
    )
