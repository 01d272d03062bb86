"""Check price file contents against the 2026 template, using the same rules for all formats.

A *contract* is the terms for one payer and plan in one record or JSON entry. A *formula* is a
contract with a percentage or an algorithm but no dollar amount. It must report the count of paid
claims and, unless that count is zero, their median and 10th and 90th percentile amounts.
"""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    collect_set,
    datediff,
    expr,
    flatten,
    get,
    lit,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from chargebook.analysis.editions import MAX_AGE_DAYS
from chargebook.functions.dates import published_date
from chargebook.functions.expressions import any_of, evaluate_once
from chargebook.functions.money import amount
from chargebook.functions.text import clean, is_filled
from chargebook.operators.joins import MaterialisedFrame
from chargebook.parsing.allowed_amounts import (
    AMOUNT_CELLS,
    STATISTIC_CELLS,
    contract_columns,
)
from chargebook.parsing.columns import build_column_maps
from chargebook.parsing.inspection import flag_corrupt_archives
from chargebook.parsing.json_files import JsonFiles, extract_json_prices
from chargebook.parsing.layouts import describe_files, stated
from chargebook.parsing.unpivot import extract_record_items, with_rate_types
from chargebook.quality.file_checks import is_version_3
from chargebook.session import checkpoint
from chargebook.sources.price_files import DownloadedFiles, PriceFiles, RecordTableFiles

_METADATA_COLUMNS = ("is_named", "version")
# Maps each contract field to its name in a JSON payer entry.
_JSON_FIELDS = {
    "dollar": "standard_charge_dollar",
    "percent": "standard_charge_percentage",
    "algorithm": "standard_charge_algorithm",
    **{field: json_field for json_field, field in STATISTIC_CELLS.items()},
}


def check_file_conformance(
    raw_files: DataFrame, records: DataFrame, today: date
) -> DataFrame:
    """Report whether each CSV, zipped and JSON file has prices and, if so, its conformance results."""
    checks = {
        "has_metadata": col("is_named") & col("last_updated_on").isNotNull(),
        **{
            name: col(name)
            for name in ("is_version_3", "is_fresh", "n_formula", "n_lacking")
        },
        "statistics_complete": col("n_lacking") == 0,
    }
    has_prices = size("rate_types") > 0
    return summarise_file_contents(raw_files, records, today).select(
        "origin",
        "source_file",
        has_prices.alias("has_prices"),
        *(when(has_prices, check).alias(name) for name, check in checks.items()),
    )


def summarise_file_contents(
    raw_files: DataFrame, records: DataFrame, today: date
) -> DataFrame:
    """Return each price file's ``failure``, metadata, ``rate_types`` and formula counts."""
    summaries = (
        _summarise_csv_contents(DownloadedFiles(raw_files)).withColumn(
            "origin", lit("raw_files")
        ),
        _summarise_json_contents(JsonFiles(raw_files)).withColumn(
            "origin", lit("raw_files")
        ),
        _summarise_csv_contents(RecordTableFiles(records)).withColumn(
            "origin", lit("mrf_records")
        ),
    )
    updated_date = published_date("last_updated_on")
    return reduce(DataFrame.unionByName, summaries).withColumns(
        {
            "updated_date": updated_date,
            "is_fresh": (datediff(lit(today), updated_date) <= MAX_AGE_DAYS).eqNullSafe(
                True
            ),
            "is_version_3": is_version_3(col("version")).eqNullSafe(True),
            "rate_types": coalesce("rate_types", array()),
            **{name: zeroifnull(name) for name in ("n_formula", "n_lacking")},
        }
    )


def _is_formula(contract: Column) -> Column:
    has_pricing_rule = amount(contract["percent"]).isNotNull() | is_filled(
        contract["algorithm"]
    )
    return has_pricing_rule & amount(contract["dollar"]).isNull()


def _lacks_statistics(contract: Column) -> Column:
    n_claims = clean(contract["allowed_count"])
    has_missing_amount = any_of(
        amount(contract[field]).isNull() for field in AMOUNT_CELLS.values()
    )
    return n_claims.isNull() | ((n_claims != "0") & has_missing_amount)


def _formula_counts() -> list[Column]:
    """Build aggregates that count all entries in the ``formulas`` array and those missing statistics."""
    incomplete_formulas = F.filter("formulas", _lacks_statistics)
    arrays_by_metric = {"n_formula": col("formulas"), "n_lacking": incomplete_formulas}
    return [
        F.sum(array_size(contracts)).alias(name)
        for name, contracts in arrays_by_metric.items()
    ]


def _summarise_csv_contents(files: PriceFiles) -> DataFrame:
    metadata_columns = {
        "is_named": stated("hospital_name").isNotNull(),
        "version": stated("version"),
    }
    metadata = checkpoint(describe_files(files).withColumns(metadata_columns))
    columns = contract_columns(metadata)
    maps = MaterialisedFrame(
        build_column_maps(metadata, *_METADATA_COLUMNS).join(
            columns, "source_file", "left"
        )
    )

    def build_contract(indices: Column) -> Column:
        return struct(
            *(get("cells", indices[field]).alias(field) for field in _JSON_FIELDS)
        )

    has_payer = expr("layout = 'wide' OR payer_name IS NOT NULL")
    formulas = when(
        has_payer, F.filter(transform("contract_columns", build_contract), _is_formula)
    )
    rate_types = array_distinct(flatten(collect_set("types")))
    summaries = (
        with_rate_types(
            extract_record_items(files.records(), maps).where("record_no > header_no")
        )
        .select(
            "source_file", evaluate_once(formulas=formulas, types=col("rate_types"))
        )
        .groupBy("source_file")
        .agg(rate_types.alias("rate_types"), *_formula_counts())
    )
    joined = checkpoint(_join_file_metadata(maps.rows, summaries))
    return flag_corrupt_archives(
        joined, files, "failure IS NULL AND rate_types IS NULL"
    )


def _summarise_json_contents(files: JsonFiles) -> DataFrame:
    def build_contract(entry: Column) -> Column:
        return struct(
            *(
                entry[json_field].alias(field)
                for field, json_field in _JSON_FIELDS.items()
            )
        )

    items = files.items()
    entries = flatten(array_compact("standard_charges.payers_information"))
    contracts = transform(
        F.filter(entries, lambda e: is_filled(e["payer_name"])), build_contract
    )
    formulas = items.select(
        "source_file", evaluate_once(formulas=F.filter(contracts, _is_formula))
    )
    rate_types = extract_json_prices(items).select("source_file", "rate_type")
    summaries = (
        formulas.unionByName(rate_types, allowMissingColumns=True)
        .groupBy("source_file")
        .agg(collect_set("rate_type").alias("rate_types"), *_formula_counts())
    )
    metadata_columns = {
        "is_named": is_filled("stated.hospital_name"),
        "version": clean("stated.version"),
    }
    return _join_file_metadata(
        files.described.rows.withColumns(metadata_columns), summaries
    )


def _join_file_metadata(files: DataFrame, summaries: DataFrame) -> DataFrame:
    metadata = files.select(
        "source_file", "failure", "last_updated_on", *_METADATA_COLUMNS
    )
    return metadata.join(summaries, "source_file", "left")
