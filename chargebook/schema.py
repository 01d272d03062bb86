"""Schemas for the tidy price table and provenance registry, plus shared column and type groups."""

from pyspark.sql.types import DoubleType, StringType, StructField, StructType

# One row per price. A null amount means no price was published; it never means zero.
TIDY_SCHEMA = StructType(
    [
        StructField("hospital_name", StringType()),
        StructField("hospital_ein", StringType()),
        StructField("code", StringType()),
        StructField("code_type", StringType()),
        StructField("description", StringType()),
        StructField("setting", StringType()),
        StructField("billing_class", StringType()),
        StructField("payer_name", StringType()),
        StructField("plan_name", StringType()),
        StructField("rate_type", StringType()),
        StructField("rate_dollar", DoubleType()),
        StructField("rate_percent", DoubleType()),
        StructField("contracting_method", StringType()),
        StructField("last_updated_on", StringType()),
        StructField("source_file", StringType()),
    ]
)
TIDY_COLUMNS = tuple(TIDY_SCHEMA.fieldNames())

HOSPITAL_WIDE_RATE_TYPES = ("gross", "discounted_cash", "min", "max")
PAYER_RATE_TYPES = ("negotiated", "estimated")
RATE_TYPES = HOSPITAL_WIDE_RATE_TYPES + PAYER_RATE_TYPES

# Code systems in which a code identifies the same procedure at every hospital.
PROCEDURE_CODE_TYPES = ("CPT", "HCPCS", "MS-DRG")

CODE_COLUMNS = ("code", "code_type")

# Composite key of a chargemaster item. Includes the description because many items can share a code.
ITEM_KEY_COLUMNS = (
    "hospital_name",
    "source_file",
    *CODE_COLUMNS,
    "description",
    "setting",
    "billing_class",
)

# Contract attributes of a payer-specific price; all are null for hospital-wide prices.
CONTRACT_TEXT_COLUMNS = ("payer_name", "plan_name", "contracting_method")

# The provenance registry has one row per hospital location; all columns are strings.
REGISTRY_COLUMNS = (
    "hospital_name",
    "system",
    "domain",
    "include",
    "mrf_url",
    "source_page_url",
    "file_format",
    "local_path",
    "bytes",
    "sha256",
    "fetched_at",
    "status",
    "notes",
)
