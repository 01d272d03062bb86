"""File freshness and price changes across successive versions of a hospital's price file."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, lag, lead, lit, struct

from chargebook.analysis.selections import filter_positive_prices
from chargebook.functions.dates import published_date
from chargebook.functions.keys import fingerprint
from chargebook.operators.joins import null_safe_join, materialise_lookup
from chargebook.operators.quantiles import median, summarise
from chargebook.schema import CODE_COLUMNS

# Hospitals must update their file at least once a year.
MAX_AGE_DAYS = 365
# Default as-of date for computing file age in reports.
REPORT_DATE = date(2026, 9, 30)

_FILE_KEY = ["hospital_name", "source_file"]
_PRICE = (
    *CODE_COLUMNS,
    "description",
    "setting",
    "billing_class",
    "payer_name",
    "plan_name",
)
_PRICE_KEY = ("price_high", "price_low")


def get_file_dates(prices: DataFrame) -> DataFrame:
    """Return the latest parseable date per hospital and file, deduplicating before parsing."""
    raw_dates = prices.select(*_FILE_KEY, "last_updated_on").distinct()
    latest_date = F.max(published_date("last_updated_on"))
    return raw_dates.groupBy(*_FILE_KEY).agg(latest_date.alias("updated_date"))


def compute_file_freshness(prices: DataFrame, today: date) -> DataFrame:
    """Compute each file's age as of ``today`` and flag stale files and each hospital's latest."""
    file_dates = get_file_dates(prices)
    recency_key = struct("updated_date", "source_file")
    latest_files = file_dates.groupBy("hospital_name").agg(
        F.max(recency_key).alias("latest")
    )
    age_days = datediff(lit(today), "updated_date")
    return null_safe_join(file_dates, latest_files, ["hospital_name"]).select(
        *file_dates.columns,
        age_days.alias("age_days"),
        (age_days > MAX_AGE_DAYS).alias("is_stale"),
        (col("source_file") == col("latest.source_file")).alias("is_latest"),
    )


def get_latest_prices(prices: DataFrame) -> DataFrame:
    """Return prices from each hospital's latest file, so comparisons do not mix file versions."""
    latest_files = (
        compute_file_freshness(prices, REPORT_DATE)
        .where("is_latest")
        .select(*_FILE_KEY)
    )
    return null_safe_join(
        prices, materialise_lookup(latest_files), _FILE_KEY, "left_semi"
    )


def compute_price_changes(prices: DataFrame) -> DataFrame:
    """Count prices added, removed, raised and lowered between a hospital's consecutive files.

    Each price is expanded into up to two rows: the new side of one comparison and the old side of
    the next. A single aggregation then pairs them, avoiding a self-join that shuffles both sides.
    """
    version_window = Window.partitionBy("hospital_name").orderBy(
        "updated_date", "source_file"
    )
    adjacent_files = materialise_lookup(
        get_file_dates(prices)
        .where("updated_date IS NOT NULL")
        .select(
            *_FILE_KEY,
            lag("source_file").over(version_window).alias("previous"),
            lead("source_file").over(version_window).alias("next"),
        )
        .where("previous IS NOT NULL OR next IS NOT NULL")
    )
    comparison_key = ["hospital_name", "old_file", "new_file", "rate_type"]
    stacked_prices = (
        filter_positive_prices(prices)
        .select(
            *_FILE_KEY, "rate_type", "rate_dollar", *fingerprint(_PRICE, _PRICE_KEY)
        )
        .join(adjacent_files, _FILE_KEY)
        .selectExpr(
            "*",
            """stack(2,
                previous, source_file, double(NULL), rate_dollar,
                source_file, next, rate_dollar, double(NULL)
            ) AS (old_file, new_file, old, new)""",
        )
        .where("old_file IS NOT NULL AND new_file IS NOT NULL")
    )
    price_pairs = stacked_prices.groupBy(*comparison_key, *_PRICE_KEY).agg(
        F.max("old").alias("old"), F.max("new").alias("new")
    )
    return summarise(
        price_pairs.withColumn("ratio", expr("new / old")),
        comparison_key,
        sized_by=stacked_prices,
        n_added=expr("count_if(old IS NULL)"),
        n_removed=expr("count_if(new IS NULL)"),
        n_raised=expr("count_if(new > old)"),
        n_lowered=expr("count_if(new < old)"),
        n_unchanged=expr("count_if(new = old)"),
        median_ratio=median("ratio"),
    )
