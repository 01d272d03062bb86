"""Parse a file's header into a *column map* that gives the position of each field in its records.

The map is stored as data, so one query plan can read any number of files with different headers,
and a header with thousands of payer columns does not produce thousands of expression branches.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, row_number, split

from chargebook.functions.expressions import sql_list
from chargebook.functions.text import strip
from chargebook.schema import HOSPITAL_WIDE_RATE_TYPES

CODE_SLOTS = 9

# Allowed-amount statistics that version 3 of the federal template adds for each payer.
STATISTICS = ("median_amount", "10th_percentile", "90th_percentile", "count")

# Header prefixes of item-level columns, regardless of how many pipe-delimited segments follow.
ITEM_COLUMN_PREFIXES = (
    "code",
    "modifiers",
    "drug_unit_of_measurement",
    "drug_type_of_measurement",
    "additional_generic_notes",
)

# Per-payer columns that are recognised but contribute no prices to the tidy table.
NON_PRICE_PAYER_COLUMNS = ("additional_payer_notes", *STATISTICS)

# Suffixes of ``standard_charge|PAYER|PLAN|suffix`` headers in wide files, by column role.
ROLE_SUFFIXES = {
    "dollar": ("negotiated_dollar", "negotiated_amount", ""),
    "percent": ("negotiated_percentage", "percent", "percentage"),
    "method": ("methodology", "contracting_method"),
    "estimated": ("estimated_amount",),
}

# Column names for the same roles in tall files: the current name, then the legacy one.
TALL_ROLE_COLUMNS = {
    "dollar": (
        "standard_charge|negotiated_dollar",
        "standard_charge|negotiated_amount",
    ),
    "percent": ("standard_charge|negotiated_percentage", "standard_charge|percent"),
    "method": ("standard_charge|methodology", "standard_charge|contracting_method"),
    "estimated": ("estimated_amount",),
}

ITEM_TEXT_COLUMNS = ("description", "modifiers", "setting", "billing_class")
FILE_METADATA_COLUMNS = (
    "source_file",
    "hospital_name",
    "hospital_ein",
    "last_updated_on",
)

# Delimiter between the segments of a column name.
PIPE_PATTERN = r"(?U)\s*+\|\s*+"

_ROLE_COLUMNS = tuple(f"{role}_column" for role in ROLE_SUFFIXES)


def classify_header_columns(
    file_layouts: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Return one row per header column with its ``role``, or one null row for a headerless file.

    A ``plain`` column is looked up by its ``plain_key``; all columns of a tall file are plain. The
    roles in ``ROLE_SUFFIXES`` also have a ``payer_name`` and ``plan_name``. The other roles are
    ``ignored`` and ``unknown``.
    """
    file_columns = dict.fromkeys(("source_file", "layout", *passthrough_columns))
    is_hospital_wide = (
        "layout = 'wide' AND start = 'standard_charge' AND size(pieces) = 2"
    )
    is_payer_column = f"role IN {sql_list(ROLE_SUFFIXES)}"
    suffixes_by_role = {
        **ROLE_SUFFIXES,
        "ignored": ("negotiated_algorithm", *NON_PRICE_PAYER_COLUMNS),
    }
    suffix_cases = (
        f"WHEN ending IN {sql_list(suffixes)} THEN '{role}'"
        for role, suffixes in suffixes_by_role.items()
    )
    role_sql = f"""CASE
        WHEN layout != 'wide' OR size(pieces) = 1 OR ({is_hospital_wide}) THEN 'plain'
        WHEN start IN {sql_list(ITEM_COLUMN_PREFIXES)} THEN 'plain'
        WHEN start IN {sql_list(NON_PRICE_PAYER_COLUMNS)} THEN 'ignored'
        WHEN start != 'standard_charge' THEN 'unknown'
        WHEN start IS NULL THEN NULL
        {" ".join(suffix_cases)}
        ELSE 'unknown'
    END AS role"""
    return (
        file_layouts.selectExpr(
            *file_columns, "posexplode_outer(header) AS (column_no, cell)"
        )
        .withColumn("column_name", strip("cell"))
        .withColumn("pieces", split("column_name", PIPE_PATTERN))
        .selectExpr(
            "*", "lower(pieces[0]) AS start", "lower(nvl(get(pieces, 3), '')) AS ending"
        )
        .selectExpr("*", role_sql)
        .selectExpr(
            *file_columns,
            "column_no",
            "column_name",
            "role",
            f"""CASE WHEN role = 'plain' THEN
                lower(if({is_hospital_wide}, array_join(pieces, '|'), column_name))
            END AS plain_key""",
            f"if({is_payer_column}, get(pieces, 1), NULL) AS payer_name",
            f"if({is_payer_column}, get(pieces, 2), NULL) AS plan_name",
        )
    )


def wide_columns(file_layouts: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return the classified header columns of the wide files."""
    return classify_header_columns(
        file_layouts.where("layout = 'wide'"), *passthrough_columns
    ).drop("layout")


def _payer_group_aggregates() -> list[Column]:
    """Build aggregates for a payer and plan's first column position and last position per role."""
    return [F.min("column_no").alias("first_column")] + [
        expr(f"max(if(role = '{role}', column_no, NULL)) AS {role}_column")
        for role in ROLE_SUFFIXES
    ]


def group_payer_columns(file_layouts: DataFrame) -> DataFrame:
    """Return each wide file's payers and plans with their header order and price column positions."""
    group_keys = ("source_file", "payer_name", "plan_name")
    position = row_number().over(
        Window.partitionBy("source_file").orderBy("first_column")
    )
    return (
        wide_columns(file_layouts)
        .groupBy(*group_keys)
        .agg(*_payer_group_aggregates())
        .where(coalesce(*_ROLE_COLUMNS).isNotNull())
        .select(*group_keys, position.alias("position"), *_ROLE_COLUMNS)
    )


def build_column_maps(file_layouts: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return one row per file with its metadata and the column positions needed to unpivot it.

    ``code_columns`` lists the code slots. ``price_columns`` lists the prices that each record can
    contain, in read order. It excludes a tall file's ``hospital_wide_columns``, because those
    prices are duplicated across records.
    """
    file_columns = (
        *FILE_METADATA_COLUMNS,
        "layout",
        "header_no",
        "failure",
        *passthrough_columns,
    )
    unknown_column = expr(
        "if(role = 'unknown', struct(column_no, column_name), NULL) AS unknown"
    )
    plain_entry_sql = "if(plain_key IS NULL, NULL, struct(plain_key, last_column))"
    payer_group_sql = (
        f"struct(first_column, payer_name, plan_name, {', '.join(_ROLE_COLUMNS)})"
    )
    parsed_headers = (
        classify_header_columns(file_layouts, *file_columns)
        .groupBy(*file_columns, "plain_key", "payer_name", "plan_name", unknown_column)
        .agg(*_payer_group_aggregates(), F.max("column_no").alias("last_column"))
        .groupBy(*file_columns)
        .agg(
            expr(f"map_from_entries(collect_list({plain_entry_sql})) AS plain"),
            expr(
                f"sort_array(collect_list(if(payer_name IS NULL, NULL, {payer_group_sql}))) AS groups"
            ),
            expr("sort_array(collect_list(unknown)).column_name AS unknown_columns"),
        )
    )
    return parsed_headers.selectExpr(
        *file_columns,
        "unknown_columns",
        *(
            f"{_column_position_sql(name)} AS {name}_column"
            for name in ITEM_TEXT_COLUMNS
        ),
        *(
            f"if(layout = 'tall', {_column_position_sql(name)}, NULL) AS {name}_column"
            for name in ("payer_name", "plan_name")
        ),
        f"{_code_columns_sql()} AS code_columns",
        f"{_hospital_wide_columns_sql()} AS hospital_wide_columns",
        f"{_price_columns_sql()} AS price_columns",
    )


def _column_position_sql(*keys: str) -> str:
    """Build SQL for the position of the first key found in the header, using its last occurrence."""
    lookups = (f"plain['{key}']" for key in keys)
    return f"coalesce({', '.join(lookups)})"


def _code_columns_sql() -> str:
    slots = (
        f"struct({slot} AS slot, {_column_position_sql(f'code|{slot}')} AS code_column, "
        f"{_column_position_sql(f'code|{slot}|type')} AS type_column)"
        for slot in range(1, CODE_SLOTS + 1)
    )
    return f"filter(array({', '.join(slots)}), slot -> slot.code_column IS NOT NULL)"


def _price_struct_sql(
    rate_type: str,
    dollar: str,
    percent: str = "int(NULL)",
    method: str = "int(NULL)",
    payer: str = "string(NULL)",
    plan: str = "string(NULL)",
) -> str:
    return (
        f"struct('{rate_type}' AS rate_type, {payer} AS payer_name, {plan} AS plan_name, "
        f"{dollar} AS dollar_column, {percent} AS percent_column, {method} AS method_column)"
    )


def _contract_prices_sql(
    dollar: str, percent: str, method: str, estimated: str, **payer_plan: str
) -> str:
    negotiated_sql = _price_struct_sql(
        "negotiated", dollar, percent, method, **payer_plan
    )
    return f"array({negotiated_sql}, {_price_struct_sql('estimated', estimated, method=method, **payer_plan)})"


def _hospital_wide_columns_sql() -> str:
    prices = (
        _price_struct_sql(name, _column_position_sql(f"standard_charge|{name}"))
        for name in HOSPITAL_WIDE_RATE_TYPES
    )
    return f"array({', '.join(prices)})"


def _price_columns_sql() -> str:
    tall_sql = _contract_prices_sql(
        **{
            role: _column_position_sql(*keys)
            for role, keys in TALL_ROLE_COLUMNS.items()
        }
    )
    group_prices_sql = _contract_prices_sql(
        *(f"g.{name}" for name in _ROLE_COLUMNS),
        payer="g.payer_name",
        plan="g.plan_name",
    )
    wide_sql = f"{_hospital_wide_columns_sql()} || flatten(transform(groups, g -> {group_prices_sql}))"
    return (
        f"filter(if(layout = 'tall', {tall_sql}, {wide_sql}), "
        "price -> coalesce(price.dollar_column, price.percent_column) IS NOT NULL)"
    )
