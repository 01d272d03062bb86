"""Strict parsing of JSON string columns."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, from_json, json_object_keys, lit, when

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_strict(text: Column, schema: str) -> Column:
    """Parse ``text`` as exactly one valid JSON value matching ``schema``, or return null.

    By default ``from_json`` ignores content after the first value and returns partial results for
    malformed input. The text is therefore wrapped in an envelope whose last field is reached only
    if everything before it is well formed. Fields that do not match their declared type become null.
    """
    envelope = concat(lit('{"document":'), text, lit(',"end":0}'))
    is_well_formed = json_object_keys(envelope) == lit(["document", "end"])
    return when(
        is_well_formed,
        from_json(envelope, f"document {schema}", _STRICT_JSON_OPTIONS)["document"],
    )
