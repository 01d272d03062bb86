"""Price comparisons across hospitals on shared billing codes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, ln, row_number, when

from chargebook.analysis.selections import (
    filter_payer_rates,
    filter_positive_prices,
    filter_procedures,
)
from chargebook.functions.keys import ITEM_ID, item_id
from chargebook.operators.joins import null_safe_join
from chargebook.operators.quantiles import Quantile, lower_median, median, summarise
from chargebook.schema import CODE_COLUMNS
from chargebook.session import checkpoint

BENCHMARK_PERCENTILES = (10, 25, 50, 75, 90)
INDEXED_RATE_TYPES = ("gross", "discounted_cash", "negotiated")

_MARKET_KEY = (*CODE_COLUMNS, "rate_type")
_SUM_OF_SQUARES_EPSILON = 1e-6


def _aggregate_hospital_prices(
    prices: DataFrame, market_key: Sequence[str], quantile: Quantile
) -> DataFrame:
    """Aggregate to one ``price`` per market and hospital, so hospitals are weighted equally."""
    return checkpoint(summarise(prices, [*market_key, "hospital_name"], price=quantile))


def compute_price_benchmarks(prices: DataFrame) -> DataFrame:
    """Compute exact percentiles of hospital median prices per code and rate type."""
    return summarise(
        _aggregate_hospital_prices(
            filter_positive_prices(prices), _MARKET_KEY, median("rate_dollar")
        ),
        _MARKET_KEY,
        n_hospitals=count("*"),
        **{
            f"p{percent}": Quantile("price", percent / 100)
            for percent in BENCHMARK_PERCENTILES
        },
    )


def compute_hospital_price_index(
    prices: DataFrame, min_hospitals: int = 3
) -> DataFrame:
    """Compute the geometric mean of price-to-market-median ratios per hospital and rate type."""
    procedure_prices = filter_procedures(
        filter_positive_prices(prices, *INDEXED_RATE_TYPES)
    )
    hospital_prices = _aggregate_hospital_prices(
        procedure_prices, _MARKET_KEY, median("rate_dollar")
    )
    market_stats = summarise(
        hospital_prices,
        _MARKET_KEY,
        market_price=median("price"),
        n_hospitals=count("*"),
    )
    return (
        null_safe_join(
            hospital_prices,
            market_stats.where(col("n_hospitals") >= min_hospitals),
            _MARKET_KEY,
        )
        .groupBy("hospital_name", "rate_type")
        .agg(
            count("*").alias("n_codes"),
            expr("exp(avg(ln(price / market_price))) AS price_index"),
        )
    )


def find_cheapest_hospitals(prices: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` hospitals with the lowest negotiated price per procedure and payer."""
    market_key = [*CODE_COLUMNS, "payer_name"]
    hospital_prices = _aggregate_hospital_prices(
        filter_procedures(filter_payer_rates(prices)),
        market_key,
        lower_median("rate_dollar"),
    )
    # Spark pushes the row_number limit down to each task, ahead of the window's shuffle.
    position = row_number().over(
        Window.partitionBy(*market_key).orderBy("price", "hospital_name")
    )
    return (
        hospital_prices.select(
            *market_key, position.alias("position"), "hospital_name", "price"
        )
        .where(col("position") <= top_n)
        .join(
            hospital_prices.groupBy(*market_key).agg(count("*").alias("n_hospitals")),
            market_key,
        )
    )


def decompose_price_variance(prices: DataFrame) -> DataFrame:
    """Decompose each code's variance in log negotiated price by hospital, item and payer.

    A single pass computes the sums of squares within codes, hospitals and items. The components
    are the differences between these sums, which avoids joining group means back to the prices.
    """
    log_rates = filter_positive_prices(prices, "negotiated").select(
        *CODE_COLUMNS, "hospital_name", *item_id(), ln("rate_dollar").alias("x")
    )
    hospital_key = [*CODE_COLUMNS, "hospital_name"]
    item_key = [*hospital_key, *ITEM_ID]
    group_stats = log_rates.groupingSets(
        [list(CODE_COLUMNS), hospital_key, item_key], *item_key
    ).agg(
        count("*").alias("n"),
        expr("var_pop(x) * count(*) AS squares"),
        expr(f"""CASE
                WHEN grouping(hospital_name) = 1 THEN 'code'
                WHEN grouping({ITEM_ID[0]}) = 1 THEN 'hospital'
                ELSE 'item'
            END AS level"""),
    )
    code_stats = group_stats.groupBy(*CODE_COLUMNS).agg(
        F.max("n").alias("n_rows"),
        expr("count_if(level = 'hospital') AS n_hospitals"),
        *(
            expr(f"sum(if(level = '{level}', squares, 0)) AS within_{level}")
            for level in ("code", "hospital", "item")
        ),
    )
    components = {
        "ss_hospital": expr("within_code - within_hospital"),
        "ss_item": expr("within_hospital - within_item"),
        "ss_payer": col("within_item"),
    }
    return code_stats.where("n_hospitals > 1").select(
        *CODE_COLUMNS,
        "n_rows",
        "n_hospitals",
        *(
            when(component < _SUM_OF_SQUARES_EPSILON, 0.0)
            .otherwise(component)
            .alias(name)
            for name, component in components.items()
        ),
    )
