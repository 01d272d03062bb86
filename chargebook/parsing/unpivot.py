"""Unpivot the records of wide and tall CSV files into one row per price.

Records are joined to their file's column map once and then processed independently, so a large
file is parsed by many tasks in parallel. Each record is split into cells once. Wide files need
no shuffle; tall files need one to deduplicate their hospital-wide prices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    exists,
    expr,
    get,
    size,
    transform,
    when,
)

from chargebook.functions.csv_text import is_blank_record, split_cells
from chargebook.functions.money import amount
from chargebook.functions.payers import PayerRule
from chargebook.functions.text import clean
from chargebook.operators.joins import MaterialisedFrame, null_safe_join
from chargebook.operators.partitions import repartition_for_reuse
from chargebook.parsing.columns import (
    FILE_METADATA_COLUMNS,
    ITEM_TEXT_COLUMNS,
    build_column_maps,
)
from chargebook.parsing.items import (
    build_code_entry,
    deduplicate_hospital_wide_prices,
    has_amount,
    explode_codes,
    filter_present_codes,
)
from chargebook.parsing.layouts import describe_files
from chargebook.parsing.normalise import (
    normalise_codes,
    normalise_contracts,
    normalise_items,
)
from chargebook.schema import (
    CONTRACT_TEXT_COLUMNS,
    HOSPITAL_WIDE_RATE_TYPES,
    TIDY_COLUMNS,
)
from chargebook.sources.price_files import PriceFiles

# Sort keys that restore the order in which prices appear in the source file.
READING_ORDER = ("record_no", "slot", "price_no")

_PRICE_COLUMNS = (*TIDY_COLUMNS, "layout", *READING_ORDER)


def map_columns(files: PriceFiles) -> MaterialisedFrame:
    """Build and materialise the column maps for all files, including failed ones."""
    return MaterialisedFrame(
        build_column_maps(describe_files(files), "size_bytes", "file_length")
    )


def extract_file_prices(files: PriceFiles, layout: str) -> DataFrame:
    """Return unnormalised tidy rows for the files with the given layout."""
    maps = map_columns(files).where(col("layout") == layout)
    unpivot_fn = unpivot_wide if layout == "wide" else unpivot
    return unpivot_fn(files.records(), maps).select(*TIDY_COLUMNS)


def unpivot(
    records: DataFrame,
    maps: MaterialisedFrame,
    rules: Sequence[PayerRule] | None = None,
) -> DataFrame:
    """Return the tidy columns, ``layout`` and ``READING_ORDER`` for each price in the mapped files.

    Passing payer ``rules`` is equivalent to calling ``normalise`` on the result, but several times
    cheaper, because values are normalised before the prices and codes are exploded.
    """
    exploded_df, deduplicated_df = unpivot_in_parts(records, maps, rules)
    return exploded_df.unionByName(deduplicated_df)


def unpivot_in_parts(
    records: DataFrame,
    maps: MaterialisedFrame,
    rules: Sequence[PayerRule] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Unpivot into two parts: rows clustered by file, and the hospital-wide prices of tall files.

    Use both in the same query so that they share a single scan of the records.
    """
    cells_df = repartition_for_reuse(_select_price_cells(records, maps), "source_file")
    deduplicated_df = _deduplicate_tall_prices(cells_df.where("layout = 'tall'"))
    if rules is not None:
        deduplicated_df = normalise_codes(normalise_items(deduplicated_df))
    return _explode_prices(cells_df, rules), deduplicated_df.selectExpr(*_PRICE_COLUMNS)


def unpivot_wide(
    records: DataFrame,
    maps: MaterialisedFrame,
    rules: Sequence[PayerRule] | None = None,
) -> DataFrame:
    """Unpivot only the wide files, without repartitioning their records."""
    return _explode_prices(
        _select_price_cells(records, maps.where("layout = 'wide'")), rules
    )


def classify_records(records: DataFrame, maps: MaterialisedFrame) -> DataFrame:
    """Classify each record of the mapped files, setting ``fate`` to the first matching category.

    In order: ``preamble``, ``blank``, ``no_code``, ``no_price`` (before deduplication), ``priced``.
    """
    category = (
        when(col("record_no") <= col("header_no"), "preamble")
        .when(is_blank_record(col("record_text")), "blank")
        .when(size("codes") == 0, "no_code")
        .when(exists(_applicable_prices(), _has_valid_amount), "priced")
        .otherwise("no_price")
    )
    return extract_record_items(records, maps).select(
        "source_file", "layout", category.alias("fate")
    )


def with_rate_types(items_df: DataFrame) -> DataFrame:
    """Add the ``rate_types`` that each record yields to the output of ``extract_record_items``."""

    def has_price(rate_type: Column) -> Column:
        return exists(
            "prices", lambda p: (p["rate_type"] == rate_type) & _has_valid_amount(p)
        )

    rate_types = when(
        size("codes") > 0, F.filter(array_distinct("prices.rate_type"), has_price)
    )
    return items_df.withColumn("prices", _applicable_prices()).withColumn(
        "rate_types", rate_types
    )


def extract_record_items(records: DataFrame, maps: MaterialisedFrame) -> DataFrame:
    """Join records to their file's column map and extract ``cells``, ``codes`` and text columns.

    A cell is null if the file has no such column or the record is too short.
    """

    def to_code_entry(slot: Column) -> Column:
        code, code_type = (
            get("cells", slot[name]) for name in ("code_column", "type_column")
        )
        return build_code_entry(slot["slot"], code, code_type)

    text_columns = (
        clean(expr(f"get(cells, {name}_column)")).alias(name)
        for name in (*ITEM_TEXT_COLUMNS, "payer_name", "plan_name")
    )
    return (
        null_safe_join(
            records, maps.where("failure IS NULL").for_join(), ["source_file"]
        )
        .withColumn("cells", split_cells(col("record_text")))
        .select(
            "*",
            filter_present_codes(transform("code_columns", to_code_entry)).alias(
                "codes"
            ),
            *text_columns,
        )
    )


def _applicable_prices() -> Column:
    """Return a record's applicable prices. Tall records with no payer get only hospital-wide ones."""
    return expr("""CASE WHEN layout = 'wide' THEN price_columns
            WHEN payer_name IS NULL THEN hospital_wide_columns
            ELSE hospital_wide_columns || price_columns
        END""")


def _has_valid_amount(price: Column) -> Column:
    positions = array(price["dollar_column"], price["percent_column"])
    return exists(
        positions, lambda position: amount(get("cells", position)).isNotNull()
    )


def _select_price_cells(records: DataFrame, maps: MaterialisedFrame) -> DataFrame:
    """Project each data record to the item columns and amount cells needed to build its prices.

    ``stated`` holds only the non-empty entries of ``price_columns``; in a wide file most are empty.
    """
    stated_prices_expr = """transform(
        filter(price_columns, price ->
            (layout = 'wide' OR payer_name IS NOT NULL)
            AND (get(cells, price.dollar_column) != '' OR get(cells, price.percent_column) != '')
        ),
        (price, number) -> struct(
            number AS price_no,
            price.rate_type AS rate_type,
            coalesce(price.payer_name, payer_name) AS payer_name,
            coalesce(price.plan_name, plan_name) AS plan_name,
            get(cells, price.dollar_column) AS rate_dollar,
            get(cells, price.percent_column) AS rate_percent,
            get(cells, price.method_column) AS contracting_method
        )
    ) AS stated"""
    hospital_wide_exprs = (
        f"get(cells, hospital_wide_columns[{index}].dollar_column) AS `{name}`"
        for index, name in enumerate(HOSPITAL_WIDE_RATE_TYPES)
    )
    items_df = extract_record_items(records, maps).where("record_no > header_no")
    passthrough_columns = (
        *FILE_METADATA_COLUMNS,
        "layout",
        "record_no",
        *ITEM_TEXT_COLUMNS,
        "codes",
    )
    return items_df.selectExpr(
        *passthrough_columns, stated_prices_expr, *hospital_wide_exprs
    )


def _explode_prices(
    cells_df: DataFrame, rules: Sequence[PayerRule] | None
) -> DataFrame:
    """Explode records into one row per ``stated`` price and code."""
    passthrough_columns = (
        *FILE_METADATA_COLUMNS,
        "layout",
        "record_no",
        "description",
        "setting",
        "billing_class",
        "codes",
    )
    items_df = cells_df if rules is None else normalise_items(cells_df)
    # A plain column input keeps the generator in the same codegen stage as downstream operators.
    # The outer variant stops the optimizer from inferring a filter that would rebuild the array.
    prices_df = items_df.selectExpr(
        *passthrough_columns, "inline_outer(stated)"
    ).withColumns(
        {
            "rate_dollar": amount("rate_dollar"),
            "rate_percent": amount("rate_percent"),
            "contracting_method": clean("contracting_method"),
        }
    )
    if rules is None:
        prices_df = explode_codes(prices_df, has_amount())
    else:
        prices_df = normalise_codes(
            explode_codes(normalise_contracts(prices_df, rules), has_amount())
        )
    return prices_df.selectExpr(*_PRICE_COLUMNS)


def _deduplicate_tall_prices(cells_df: DataFrame) -> DataFrame:
    """Deduplicate the hospital-wide prices of tall files, keeping the first occurrence."""
    # Negative numbers sort these before the payer-specific prices of the same record.
    price_no_expr = (
        f"-find_in_set(rate_type, '{','.join(reversed(HOSPITAL_WIDE_RATE_TYPES))}')"
    )
    deduplicated_df = deduplicate_hospital_wide_prices(
        cells_df.drop("layout", "stated"), "record_no", FILE_METADATA_COLUMNS
    )
    null_contract_exprs = (f"string(NULL) AS {name}" for name in CONTRACT_TEXT_COLUMNS)
    return deduplicated_df.selectExpr(
        "*",
        *null_contract_exprs,
        "double(NULL) AS rate_percent",
        "'tall' AS layout",
        f"{price_no_expr} AS price_no",
    )
