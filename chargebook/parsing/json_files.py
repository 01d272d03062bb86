"""Flatten the nested items, charges and payers of JSON price files into tidy rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    from_json,
    inline,
    transform,
    when,
)

from chargebook.functions.expressions import evaluate_once
from chargebook.functions.files import ein_in_name, has_suffix, stem
from chargebook.functions.money import amount
from chargebook.functions.text import clean
from chargebook.operators.joins import MaterialisedFrame, null_safe_join
from chargebook.parsing.columns import FILE_METADATA_COLUMNS
from chargebook.parsing.items import (
    build_code_entry,
    has_amount,
    explode_codes,
    filter_present_codes,
)
from chargebook.schema import (
    CONTRACT_TEXT_COLUMNS,
    HOSPITAL_WIDE_RATE_TYPES,
    TIDY_COLUMNS,
)
from chargebook.session import checkpoint
from chargebook.sources.json_records import FACT_FIELDS, read_items_and_metadata

# Maps each hospital-wide rate type to its field in a charge object.
HOSPITAL_WIDE_FIELDS = {
    "gross": "gross_charge",
    "discounted_cash": "discounted_cash",
    "min": "minimum",
    "max": "maximum",
}

# Amounts are read as strings so that values such as "$1,200" are parsed the same way as CSV cells.
_ITEM_SCHEMA = """struct<
    description: string,
    code_information: array<struct<code: string, type: string>>,
    standard_charges: array<struct<
        setting: string, billing_class: string,
        gross_charge: string, discounted_cash: string, minimum: string, maximum: string,
        payers_information: array<struct<
            payer_name: string, plan_name: string, methodology: string,
            standard_charge_dollar: string, standard_charge_percentage: string,
            standard_charge_algorithm: string, estimated_amount: string,
            median_amount: string, `10th_percentile`: string, `90th_percentile`: string,
            count: string
        >>
    >>
>"""


class JsonFiles:
    """Reader for the raw ``*.json`` files.

    ``described`` has one row per file, with its hospital metadata, the raw values in ``stated``,
    and a ``failure`` if it is not a valid JSON object. Each file is read once, and its items are
    rebalanced across partitions before they are parsed.
    """

    def __init__(self, raw_files: DataFrame):
        parts = read_items_and_metadata(
            raw_files.where(has_suffix("file_name", "json"))
        )
        self._parts = checkpoint(parts.hint("rebalance"))
        raw_metadata = from_json(
            "facts", ", ".join(f"{name} string" for name in FACT_FIELDS)
        )
        metadata_exprs = {
            "hospital_name": coalesce(
                clean("stated.hospital_name"), stem("source_file")
            ),
            "hospital_ein": ein_in_name("source_file"),
            "last_updated_on": clean("stated.last_updated_on"),
            "failure": when(col("stated").isNull(), "invalid_json"),
        }
        files = self._parts.where("item IS NULL").select(
            "source_file", raw_metadata.alias("stated")
        )
        self.described = MaterialisedFrame(files.withColumns(metadata_exprs))

    def items(self) -> DataFrame:
        """Return the parsed items of the valid files."""
        raw_items = self._parts.where("item IS NOT NULL")
        valid_files = self.described.where("failure IS NULL").for_join()
        parsed = evaluate_once(parsed=from_json("item", _ITEM_SCHEMA))
        items = null_safe_join(raw_items, valid_files, ["source_file"]).select(
            *FILE_METADATA_COLUMNS, parsed
        )
        return items.select(*FILE_METADATA_COLUMNS, "parsed.*")


def extract_json_prices(items: DataFrame) -> DataFrame:
    """Flatten items into one row per price and code, before normalisation."""
    codes = transform(
        "code_information", lambda c, i: build_code_entry(i + 1, c["code"], c["type"])
    )
    charges = items.select(
        *FILE_METADATA_COLUMNS,
        clean("description").alias("description"),
        filter_present_codes(codes).alias("codes"),
        "standard_charges",
    ).select(*FILE_METADATA_COLUMNS, "description", "codes", inline("standard_charges"))
    text_columns = ("setting", "billing_class", *CONTRACT_TEXT_COLUMNS)
    rates = charges.select(
        *FILE_METADATA_COLUMNS,
        "description",
        "codes",
        "setting",
        "billing_class",
        inline(_build_rate_entries()),
    ).withColumns(
        {
            **{name: clean(name) for name in text_columns},
            **{name: amount(name) for name in ("rate_dollar", "rate_percent")},
        }
    )
    has_payer_if_required = (
        col("rate_type").isin(*HOSPITAL_WIDE_RATE_TYPES) | col("payer_name").isNotNull()
    )
    return explode_codes(rates, has_payer_if_required & has_amount()).select(
        *TIDY_COLUMNS
    )


def _build_rate_entries() -> Column:
    """Build an array of all candidate rates for a charge, leaving the values unparsed."""

    def build_rate_sql(
        rate_type: str, dollar: str, percent: str = "NULL", with_payer: bool = False
    ) -> str:
        payer, plan, method = (
            f"p.{field}" if with_payer else "string(NULL)"
            for field in ("payer_name", "plan_name", "methodology")
        )
        return (
            f"struct('{rate_type}' AS rate_type, {dollar} AS rate_dollar, "
            f"string({percent}) AS rate_percent, {payer} AS payer_name, {plan} AS plan_name, "
            f"{method} AS contracting_method)"
        )

    hospital_wide = ", ".join(
        build_rate_sql(*pair) for pair in HOSPITAL_WIDE_FIELDS.items()
    )
    negotiated = build_rate_sql(
        "negotiated",
        "p.standard_charge_dollar",
        "p.standard_charge_percentage",
        with_payer=True,
    )
    estimated = build_rate_sql("estimated", "p.estimated_amount", with_payer=True)
    payers = "nvl(payers_information, array())"
    per_payer = f"transform({payers}, p -> array({negotiated}, {estimated}))"
    return expr(f"array({hospital_wide}) || flatten({per_payer})")
