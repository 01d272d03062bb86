"""Parse hospital locations from pointer files.

Every hospital must publish ``cms-hpt.txt``, which points to its current price files. Sites write it
as JSON, as loose ``key: value`` blocks, or not at all, leaving only links in a web page. Each
parser converts text into a list of *parts*: a ``name``, ``page`` or ``url`` with its value, or a
``gap`` (blank line). A shared step groups the parts into locations with a per-response window.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    concat,
    expr,
    flatten,
    from_json,
    get,
    lit,
    lower,
    map_entries,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from chargebook.functions.expressions import evaluate_once, map_lookup
from chargebook.functions.files import resolve_url
from chargebook.functions.json_text import parse_json_strict
from chargebook.functions.text import drop_byte_order_mark, strip, whole_word

# Key aliases for each part of a location, including a common misspelling.
POINTER_KEYS = {
    "url": (
        "mrf-url",
        "mfr-url",
        "mrf",
        "machine-readable-file",
        "machine-readable-file-url",
    ),
    "name": ("location-name", "hospital-name", "location", "name"),
    "page": ("source-page-url", "source-page", "source"),
}

# Markdown characters to strip from keys and headings, and from values.
_KEY_MARKUP = "*_#`"
_VALUE_MARKUP = "*_"
_LIST_MARKER = r"(?U)\A[-*•]*\s*(?:\d+[.)]\s*)?"

# Patterns for links in free text and for the keywords that identify a price file link.
_LINK_PATTERN = r"""(?iU)https?://[^\s'"<>)\]]+"""
_PRICE_FILE_PATTERN = (
    f"(?i){whole_word('hpt')}|standard[-_]?charges|price[-_]?transparency"
)

_RESPONSE_COLUMNS = ("response_id", "domain", "fetched_at", "base_url")


def parse_locations(responses: DataFrame, *formats: str) -> DataFrame:
    """Parse each response's locations using the first of ``formats`` that yields any.

    Supported formats are ``json``, ``blocks`` and ``links``; by default all are tried in this
    order. Once a parser finds a URL in a response, the remaining parsers skip that response.
    """
    parsers = {
        "json": _extract_json_parts,
        "blocks": _extract_block_parts,
        "links": _extract_link_parts,
    }
    documents = (
        responses.where("status = 200 AND body IS NOT NULL")
        .select(*_RESPONSE_COLUMNS, drop_byte_order_mark(strip("body")).alias("text"))
        .dropDuplicates(["response_id"])
        .withColumns({"form": lit(None), "parts": lit(None)})
    )
    for fmt in formats or parsers:
        has_url = array_contains("found.part", "url")
        documents = documents.select(
            "*", evaluate_once(found=parsers[fmt](col("text")))
        ).select(
            *_RESPONSE_COLUMNS,
            when(has_url, None).otherwise(col("text")).alias("text"),
            when(has_url, fmt).otherwise(col("form")).alias("form"),
            when(has_url, col("found")).otherwise(col("parts")).alias("parts"),
        )
    file_base_url = expr("if(form = 'links', NULL, base_url)")
    page_base_url = expr("if(form = 'json', base_url, NULL)")
    return _assemble_locations(documents).select(
        "response_id",
        "position",
        "domain",
        "fetched_at",
        "form",
        "name",
        resolve_url(file_base_url, "mrf_url").alias("mrf_url"),
        resolve_url(page_base_url, "source_page_url").alias("source_page_url"),
    )


def _assemble_locations(documents: DataFrame) -> DataFrame:
    """Number locations by a running count of URLs, then aggregate the parts of each into one row.

    Each part belongs to the location of the next URL, except that pages directly following a URL
    belong to that URL's location.
    """
    response_window = Window.partitionBy("response_id").orderBy("number")
    preceding_window = response_window.rowsBetween(Window.unboundedPreceding, -1)
    n_preceding_urls = expr("count_if(part = 'url')").over(preceding_window)
    last_non_page_part = expr("last(if(part = 'page', NULL, part), true)").over(
        preceding_window
    )
    is_trailing_page = (col("part") == "page") & (last_non_page_part == "url")
    position = when(is_trailing_page, n_preceding_urls).otherwise(n_preceding_urls + 1)
    return (
        documents.select(
            *_RESPONSE_COLUMNS, "form", posexplode("parts").alias("number", "item")
        )
        .select(*_RESPONSE_COLUMNS, "form", "number", "item.*")
        .withColumn("position", position.cast("int"))
        .groupBy(*_RESPONSE_COLUMNS, "form", "position")
        .agg(
            expr("min_by(value, if(part = 'name', number, NULL)) AS name"),
            expr("max(if(part = 'url', value, NULL)) AS mrf_url"),
            expr("max_by(value, if(part = 'page', number, NULL)) AS source_page_url"),
        )
        .where("mrf_url IS NOT NULL")
    )


def _build_part(part: Column | str, value: Column) -> Column:
    return struct(lit(part).alias("part"), value.alias("value"))


def _classify_key(key: Column) -> Column:
    """Normalise a key such as ``**MRF URL**`` and map it to ``url``, ``name`` or ``page``."""
    normalised_key = regexp_replace(lower(strip(key, _KEY_MARKUP)), r"(?U)[\s_]+", "-")
    return map_lookup(
        {key: part for part, keys in POINTER_KEYS.items() for key in keys},
        normalised_key,
    )


def _parse_json_objects(text: Column) -> Column:
    """Parse a JSON object or array into an array of JSON strings; non-object elements are null."""
    is_array = text.rlike(r"\A\s*\[")
    is_object = text.rlike(r"\A\s*\{")
    array_text = when(is_array, text).when(is_object, concat(lit("["), text, lit("]")))
    elements = parse_json_strict(array_text, "array<string>")
    # All elements are returned as strings, so a string containing JSON looks like an object. Such
    # a string needs escaped quotes, so a copy with its escapes masked distinguishes the two.
    masked_elements = from_json(
        regexp_replace(array_text, r"\\.", "_"), "array<string>"
    )
    objects = zip_with(
        elements, masked_elements, lambda raw, masked: when(masked.contains('"'), raw)
    )
    # Reject comma-separated top-level objects, which are valid JSON only once wrapped in brackets.
    return when(is_array | (size(elements) == 1), objects)


def _extract_json_parts(text: Column) -> Column:
    """Extract the first name, page and URL field from each JSON object that has a URL."""

    def classify_fields(entry: Column) -> Column:
        fields = map_entries(from_json(entry, "map<string, string>"))
        return transform(
            fields, lambda f: _build_part(_classify_key(f["key"]), f["value"])
        )

    def get_first_value(fields: Column, part: str) -> Column:
        return get(F.filter(fields, lambda field: field["part"] == part), 0)["value"]

    def build_ordered_parts(fields: Column) -> Column:
        return array(
            *(
                _build_part(part, get_first_value(fields, part))
                for part in ("name", "page", "url")
            )
        )

    entries = transform(_parse_json_objects(text), classify_fields)
    entries_with_url = F.filter(
        entries, lambda fields: get_first_value(fields, "url") != ""
    )
    return flatten(transform(entries_with_url, build_ordered_parts))


def _extract_block_parts(text: Column) -> Column:
    """Extract parts from blank lines, headings, and recognised keys with a value."""

    def classify_line(pair: Column) -> Column:
        key, value = pair[0], get(pair, 1)
        heading = _build_part(
            when(key == "", "gap").otherwise("name"), strip(key, _KEY_MARKUP)
        )
        field = _build_part(_classify_key(key), strip(value, _VALUE_MARKUP))
        return when(value.isNull(), heading).otherwise(field)

    def is_valid_part(line: Column) -> Column:
        return (line["part"] == "gap") | (
            line["part"].isNotNull() & (line["value"] != "")
        )

    lines = transform(split(text, r"\R"), lambda line: strip(line))
    lines = F.filter(lines, lambda line: ~line.startswith("#"))
    lines = transform(lines, lambda line: regexp_replace(line, _LIST_MARKER, ""))
    pairs = transform(lines, lambda line: split(line, ":", 2))
    return F.filter(transform(pairs, classify_line), is_valid_part)


def _extract_link_parts(text: Column) -> Column:
    links = regexp_extract_all(text, lit(_LINK_PATTERN), 0)
    price_file_links = F.filter(links, lambda link: link.rlike(_PRICE_FILE_PATTERN))
    return transform(price_file_links, lambda link: _build_part("url", link))
