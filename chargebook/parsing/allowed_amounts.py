"""Parse the 2026 template's allowed-amount statistics, with one rate type per statistic.

These statistics describe past claims rather than prices, so they are excluded from the tidy table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, split, struct, when

from chargebook.functions.money import amount, parse_whole_number
from chargebook.functions.text import strip
from chargebook.operators.joins import MaterialisedFrame
from chargebook.parsing.columns import (
    PIPE_PATTERN,
    TALL_ROLE_COLUMNS,
    build_column_maps,
    classify_header_columns,
)
from chargebook.parsing.items import explode_codes
from chargebook.parsing.layouts import describe_files
from chargebook.parsing.unpivot import extract_record_items
from chargebook.schema import CODE_COLUMNS
from chargebook.sources.price_files import PriceFiles

# Maps each statistic's template name to its column name here and in the feed.
STATISTIC_CELLS = {
    "median_amount": "median_amount",
    "10th_percentile": "percentile_10",
    "90th_percentile": "percentile_90",
    "count": "allowed_count",
}

# Source column for each rate type.
AMOUNT_CELLS = {
    "allowed_median": "median_amount",
    "allowed_p10": "percentile_10",
    "allowed_p90": "percentile_90",
}


def unpivot_allowed_amounts(contracts: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot to one row per code and parseable statistic.

    ``contracts`` must have the payer and plan names, ``codes`` and the ``STATISTIC_CELLS`` columns.
    ``in_order`` is false when a row's percentiles and median are out of order.
    """
    stack_args = ", ".join(
        f"'{rate_type}', {column}" for rate_type, column in AMOUNT_CELLS.items()
    )
    rates = (
        contracts.withColumns(
            {column: amount(column) for column in AMOUNT_CELLS.values()}
        )
        .withColumn(
            "n_claims", parse_whole_number(strip("allowed_count"), max_digits=9)
        )
        .selectExpr(
            "*",
            f"stack({len(AMOUNT_CELLS)}, {stack_args}) AS (rate_type, rate_dollar)",
            """(percentile_10 > median_amount OR median_amount > percentile_90
                OR percentile_10 > percentile_90) IS NOT TRUE AS in_order""",
        )
    )
    output_columns = ("payer_name", "plan_name", "rate_dollar", "n_claims", "in_order")
    valid_rates = explode_codes(rates, col("rate_dollar").isNotNull())
    return valid_rates.select(
        *id_columns, "slot", "rate_type", *CODE_COLUMNS, *output_columns
    )


def extract_file_allowed_amounts(files: PriceFiles) -> DataFrame:
    """Extract the statistics from wide and tall CSV files, by ``source_file`` and ``record_no``."""
    file_layouts = describe_files(files)
    column_maps = MaterialisedFrame(
        build_column_maps(file_layouts).join(
            contract_columns(file_layouts), "source_file"
        )
    )
    amount_fields_sql = ", ".join(f"payer.{column}" for column in AMOUNT_CELLS.values())
    column_maps = column_maps.where(
        f"exists(contract_columns, payer -> coalesce({amount_fields_sql}) IS NOT NULL)"
    )
    statistics_sql = ", ".join(
        f"get(cells, payer.{column}) AS {column}" for column in STATISTIC_CELLS.values()
    )
    contracts_sql = f"""transform(
        filter(contract_columns, payer -> coalesce(payer.payer_name, payer_name) IS NOT NULL),
        payer -> struct(
            coalesce(payer.payer_name, payer_name) AS payer_name,
            coalesce(payer.plan_name, plan_name) AS plan_name,
            {statistics_sql}
        )
    ) AS stated"""
    id_columns = ("hospital_name", "source_file", "record_no")
    contracts = (
        extract_record_items(files.records(), column_maps)
        .where("record_no > header_no")
        .selectExpr(*id_columns, "codes", contracts_sql)
        .selectExpr(*id_columns, "codes", "inline_outer(stated)")
    )
    return unpivot_allowed_amounts(contracts, *id_columns)


def contract_columns(file_layouts: DataFrame) -> DataFrame:
    """Return each file's price and statistic column positions, grouped by payer and plan.

    A tall file has a single group. The price is a ``dollar`` amount, a ``percent`` or an
    ``algorithm``. Wide files name a statistic column ``count|PAYER|PLAN`` or
    ``standard_charge|PAYER|PLAN|count``.
    """
    is_charge = "lower(pieces[0]) = 'standard_charge'"
    header_key_sql = f"""CASE
        WHEN layout = 'tall' THEN plain_key
        WHEN role IN ('dollar', 'percent') THEN '*' || role
        WHEN role = 'ignored' THEN '*' || lower(if({is_charge}, get(pieces, 3), pieces[0]))
    END AS meaning"""
    # Header keys for each field: the wide-file key, then the tall-file names in precedence order.
    header_keys = {
        "dollar": ("*dollar", *TALL_ROLE_COLUMNS["dollar"]),
        "percent": ("*percent", *TALL_ROLE_COLUMNS["percent"]),
        "algorithm": ("*negotiated_algorithm", "standard_charge|negotiated_algorithm"),
        **{field: (f"*{name}", name) for name, field in STATISTIC_CELLS.items()},
    }

    def get_last_position(key: str) -> Column:
        return F.max(when(col("meaning") == key, col("column_no")))

    positions = (
        coalesce(*map(get_last_position, header_keys[field])).alias(field)
        for field in header_keys
    )
    contract_struct = struct("payer_name", "plan_name", *header_keys)
    return (
        classify_header_columns(file_layouts)
        .withColumn("pieces", split("column_name", PIPE_PATTERN))
        .selectExpr(
            "source_file",
            "column_no",
            header_key_sql,
            "if(layout = 'wide', get(pieces, 1), NULL) AS payer_name",
            "if(layout = 'wide', get(pieces, 2), NULL) AS plan_name",
        )
        .where(
            col("meaning").isin([key for keys in header_keys.values() for key in keys])
        )
        .groupBy("source_file", "payer_name", "plan_name")
        .agg(*positions)
        .groupBy("source_file")
        .agg(collect_list(contract_struct).alias("contract_columns"))
    )
