"""Extract price file metadata from file names, URLs and leading bytes."""

from urllib.parse import urljoin

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    decode,
    lit,
    lower,
    overlay,
    regexp_extract,
    regexp_replace,
    replace,
    startswith,
    substring,
    substring_index,
    when,
)
from pyspark.sql.types import StringType

from chargebook.functions.expressions import as_column, first_match
from chargebook.functions.text import empty_as_null

# File extensions that the CSV parser supports, and those that hospitals publish.
PARSED_SUFFIXES = ("csv", "txt", "zip")
PUBLISHED_FORMATS = ("csv", "json", "zip", "xlsx", "txt")

# Patterns for detecting a file's format from its leading bytes; the first match wins.
FORMAT_SIGNATURES = {
    "zip": r"\APK\x03\x04",
    "json": r"\A(?:\xEF\xBB\xBF)?\s*[{\[]",
    "csv": "[,|]",
}
SNIFF_BYTES = 4096

_SUFFIX = r"(?s)(?<=.)\.([^.]+)\z"
_LEADING_EIN = r"(?U)\A([0-9]{2}-?[0-9]{7})[-_.\s]"
# Absolute URLs that resolution would leave unchanged.
_PLAIN_URL = r"\Ahttps?://[\w.-]++(?:/[\w.%/-]*+)?+(?:\?[\w.%=&-]++)?+\z"
_URL_PATH = r"\A(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/?#]*)?([^?#]*)"


def suffix(name: Column | str) -> Column:
    """Return the lowercase extension, or null if the last dot is missing, leading or trailing."""
    return empty_as_null(lower(regexp_extract(name, _SUFFIX, 1)))


def has_suffix(name: Column | str, extension: str) -> Column:
    """Check whether the lowercased file name ends with a dot followed by ``extension``."""
    return lower(name).endswith(f".{extension}")


def stem(name: Column | str) -> Column:
    """Remove the extension and its dot from a file name."""
    return regexp_replace(name, _SUFFIX, "")


def base_name(path: Column | str) -> Column:
    """Return the last path segment, or the whole path if it contains no slash."""
    return substring_index(path, "/", -1)


def is_accepted(name: Column | str) -> Column:
    """Check that the file is not hidden and has an extension that the CSV parser supports."""
    is_supported = coalesce(suffix(name).isin(*PARSED_SUFFIXES), lit(False))
    return is_supported & ~startswith(name, lit("."))


def ein_in_name(name: Column | str) -> Column:
    """Extract the leading EIN (tax ID) from a file name, formatted as ``dd-ddddddd``.

    A separator must follow the ninth digit, so a ten-digit provider number yields null.
    """
    digits = replace(regexp_extract(name, _LEADING_EIN, 1), lit("-"))
    return overlay(empty_as_null(digits), lit("-"), 3, 0)


def url_file_name(url: Column | str) -> Column:
    """Return the last path segment of a URL, excluding the query string and fragment."""
    return base_name(regexp_extract(url, _URL_PATH, 1))


def url_format(url: Column | str) -> Column:
    """Infer the file format from a URL's extension, defaulting to ``unknown``."""
    extension = suffix(url_file_name(url))
    return when(extension.isin(*PUBLISHED_FORMATS), extension).otherwise("unknown")


def sniffed_format(content: Column | str) -> Column:
    """Detect the format from the file signature, since extensions are unreliable.

    Returns ``zip``, ``json``, ``csv`` or ``unknown``.
    """
    signature = decode(substring(content, 1, SNIFF_BYTES), "ISO-8859-1")
    cases = (
        (signature.rlike(pattern), name) for name, pattern in FORMAT_SIGNATURES.items()
    )
    return first_match(cases).otherwise("unknown")


def _to_absolute_url(base: str, link: str) -> str:
    try:
        return urljoin(base, link)
    except ValueError:
        return link


@arrow_udf(StringType())
def _resolve_urls(bases: pa.Array, links: pa.Array) -> pa.Array:
    has_link = links.is_valid()
    resolved = map(
        _to_absolute_url,
        bases.filter(has_link).to_pylist(),
        links.drop_null().to_pylist(),
    )
    return pc.replace_with_mask(links, has_link, pa.array(resolved, pa.string()))


def resolve_url(base: Column | str, link: Column | str) -> Column:
    """Resolve ``link`` against ``base``; leave it unchanged if malformed or ``base`` is null.

    Most links are already absolute, so only the remaining ones are passed to the Python UDF.
    """
    base, link = as_column(base), as_column(link)
    needs_resolution = base.isNotNull() & ~link.rlike(_PLAIN_URL)
    return coalesce(
        _resolve_urls(when(needs_resolution, base), when(needs_resolution, link)), link
    )
