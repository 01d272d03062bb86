"""Detect hospital metadata, header and layout from the leading records of a price file.

Records 0 and 1 hold metadata keys and values, and the header follows within the leading records. A
*tall* file names the payer in a column; a *wide* one has a group of columns per payer and plan.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    coalesce,
    col,
    exists,
    expr,
    inline_outer,
    lower,
    max_by,
    posexplode_outer,
    struct,
    transform,
    when,
)

from chargebook.functions.csv_text import split_cells
from chargebook.functions.files import ein_in_name, stem
from chargebook.functions.text import clean, strip
from chargebook.sources.price_files import PriceFiles

PRICE_LAYOUTS = ("tall", "wide")


def describe_files(files: PriceFiles) -> DataFrame:
    """Return one row per file, with its ``metadata``, ``header``, ``layout`` and hospital details.

    ``failure`` is the reason a file cannot yield prices, based only on its leading records.
    """
    return (
        files.openings()
        .withColumn("opening", transform("opening", split_cells))
        .select(
            "*", _parse_metadata().alias("metadata"), inline_outer(_find_first_header())
        )
        .withColumns({"n_columns": array_size("header"), "layout": _detect_layout()})
        .withColumns(
            {
                "failure": coalesce(
                    "unreadable",
                    when(col("layout").isNull(), "no_header"),
                    when(col("layout") == "unknown", "unknown_layout"),
                ),
                "hospital_name": coalesce(stated("hospital_name"), stem("source_file")),
                "hospital_ein": ein_in_name("source_file"),
                "last_updated_on": stated("last_updated_on"),
            }
        )
        .drop("opening", "unreadable")
    )


def stated(key: str) -> Column:
    """Look up ``key`` in the ``metadata`` column, using the last value if the key is duplicated."""
    return expr(
        f"try_element_at(filter(metadata, pair -> pair.key = '{key}'), -1).value"
    )


def _parse_metadata() -> Column:
    pairs = expr("""filter(
            zip_with(get(opening, 0), get(opening, 1), (key, value) -> struct(key, value)),
            pair -> pair.key IS NOT NULL AND pair.value IS NOT NULL
        )""")
    return transform(
        pairs,
        lambda pair: struct(
            lower(strip(pair["key"])).alias("key"), clean(pair["value"]).alias("value")
        ),
    )


def _find_first_header() -> Column:
    """Return the first header as an array of 0 or 1 ``struct<header_no, header, header_keys>``."""
    candidates = transform(
        "opening",
        lambda cells, record_no: struct(
            record_no.alias("header_no"),
            cells.alias("header"),
            transform(cells, lambda cell: lower(strip(cell))).alias("header_keys"),
        ),
    )

    def is_header(candidate: Column) -> Column:
        keys = candidate["header_keys"]
        has_code_or_charge = exists(
            keys, lambda key: key.rlike(r"\A(?:code|standard_charge)")
        )
        return array_contains(keys, "description") & has_code_or_charge

    return F.slice(F.filter(candidates, is_header), 1, 1)


def _detect_layout() -> Column:
    return expr("""CASE
            WHEN array_contains(header_keys, 'payer_name') THEN 'tall'
            WHEN exists(header, cell -> startswith(lower(cell), 'standard_charge|')) THEN 'wide'
            WHEN header IS NOT NULL THEN 'unknown'
        END""")


def extract_metadata_entries(files: PriceFiles) -> DataFrame:
    """Return ``meta_key`` and ``meta_value`` rows for each file, keeping the last value per key."""
    pairs = describe_files(files).select("source_file", posexplode_outer("metadata"))
    return (
        pairs.where(col("col.key") != "")
        .groupBy("source_file", col("col.key").alias("meta_key"))
        .agg(max_by("col.value", "pos").alias("meta_value"))
    )


def summarise_layouts(files: PriceFiles) -> DataFrame:
    """Return each file's header position, layout and the hospital metadata added to its prices."""
    return describe_files(files).select(
        "source_file",
        "header_no",
        "n_columns",
        "layout",
        "hospital_name",
        "hospital_ein",
        "last_updated_on",
    )
