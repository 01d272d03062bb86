"""Fetch pointer files and price files from hospital websites on the executors.

Requests are partitioned by host, so many sites are fetched in parallel while each host is limited
to a few tasks. Failed requests are returned as rows. Evaluating a DataFrame from this module sends
its requests, so write or checkpoint it before using it.
"""

import hashlib
import re
import time
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from http import HTTPStatus
from http.client import HTTPException, HTTPResponse, IncompleteRead
from urllib.error import HTTPError
from urllib.parse import quote, urlsplit
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_replace,
    substring_index,
    xxhash64,
)

from chargebook import __version__
from chargebook.functions.files import (
    FORMAT_SIGNATURES,
    SNIFF_BYTES,
    stem,
    url_file_name,
)
from chargebook.functions.text import is_filled, strip
from chargebook.sources.file_streams import BUFFER_BYTES, resolve_file_system
from chargebook.sources.raw_files import absolute_path, map_rows

# The pointer file name that the federal rule requires every hospital to use.
POINTER_FILE = "cms-hpt.txt"

_NETWORK_ERRORS = (OSError, HTTPException, ValueError)
_TIMESTAMP = pa.timestamp("us", "UTC")
_RESPONSE_SCHEMA = pa.schema(
    {
        "domain": pa.string(),
        "fetched_at": _TIMESTAMP,
        "base_url": pa.string(),
        "status": pa.int32(),
        "error": pa.string(),
        "body": pa.string(),
    }
)
_DOWNLOAD_SCHEMA = pa.schema(
    {
        "mrf_url": pa.string(),
        "fetched_at": _TIMESTAMP,
        "file_name": pa.string(),
        "size_bytes": pa.int64(),
        "failure": pa.string(),
    }
)


class DownloadError(Exception):
    """Raised when a download fails. The message is the status to record in the registry."""


@dataclass(frozen=True)
class WebClient:
    """HTTP client for executor tasks. ``pause`` is the delay in seconds before each request."""

    pause: float = 1.0
    timeout: float = 90.0
    tasks_per_host: int = 2
    open_url: Callable[..., HTTPResponse] = urlopen

    def get(self, url: str, headers: dict[str, str] | None = None) -> HTTPResponse:
        """Send a GET request. URLs are untrusted, so only HTTP and HTTPS are allowed."""
        if urlsplit(url).scheme not in ("http", "https"):
            raise ValueError(f"{url} is no web address.")
        time.sleep(self.pause)
        headers = {"User-Agent": f"chargebook/{__version__}", **(headers or {})}
        request = Request(quote(url, safe="%/:?#[]@!$&'()*+,;="), headers=headers)
        return self.open_url(request, timeout=self.timeout)

    def blocks(self, url: str) -> Iterator[bytes]:
        """Stream a file in chunks, resuming after interruptions while attempts make progress."""
        bytes_received, validator = 0, None
        while True:
            offset = bytes_received
            range_headers = (
                {"Range": f"bytes={offset}-", "If-Range": validator} if offset else None
            )
            try:
                with self.get(url, range_headers) as resp:
                    if offset and resp.status != HTTPStatus.PARTIAL_CONTENT:
                        raise DownloadError("download-error: interrupted")
                    validator = (
                        validator
                        or resp.headers["ETag"]
                        or resp.headers["Last-Modified"]
                    )
                    while chunk := resp.read1(BUFFER_BYTES):
                        bytes_received += len(chunk)
                        yield chunk
                    if resp.length:
                        raise IncompleteRead(b"", resp.length)
                return
            except HTTPError as error:
                raise DownloadError(f"download-http-{error.code}") from error
            except _NETWORK_ERRORS as error:
                if bytes_received == offset or not validator:
                    raise DownloadError(
                        f"download-error: {type(error).__name__}"
                    ) from error


def request_pointer_files(
    sites: DataFrame, client: WebClient, first_id: int = 0
) -> DataFrame:
    """Fetch one ``pointer_responses`` row per distinct domain, with IDs from ``first_id`` up."""

    def fetch_pointer_file(site: dict) -> Iterator[tuple]:
        try:
            with client.get(site["url"]) as resp:
                result = (
                    resp.url,
                    resp.status,
                    None,
                    resp.read().decode(errors="replace"),
                )
        except HTTPError as error:
            result = site["url"], error.code, None, None
        except _NETWORK_ERRORS as error:
            result = None, None, type(error).__name__, None
        yield site["domain"], datetime.now(UTC), *result

    base_url = "if(domain RLIKE '(?i)^https?://', '', 'https://') || trim(TRAILING '/' FROM domain)"
    domains = (
        sites.where(is_filled("domain"))
        .select(strip("domain").alias("domain"))
        .distinct()
    )
    urls = domains.selectExpr("domain", f"{base_url} || '/{POINTER_FILE}' AS url")
    responses = map_rows(
        _repartition_by_host(urls, client), fetch_pointer_file, _RESPONSE_SCHEMA
    )
    return responses.select(
        (monotonically_increasing_id() + first_id).alias("response_id"), "*"
    )


def download_files(df: DataFrame, folder: str, client: WebClient) -> DataFrame:
    """Download each distinct ``mrf_url`` to ``folder``; return its file metadata or ``failure``."""
    folder = absolute_path(folder)

    def download(link: dict) -> Iterator[tuple]:
        try:
            result = *_save_download(client.blocks(link["url"]), folder, link), None
        except DownloadError as error:
            result = None, None, str(error)
        yield link["mrf_url"], datetime.now(UTC), *result

    url = strip("mrf_url")
    safe_stem = regexp_replace(
        stem(url_file_name(url)), r"(?:%..|[^-\w])+", "_"
    ).substr(1, 150)
    links = df.select("mrf_url").distinct().withColumns({"url": url, "stem": safe_stem})
    downloads = map_rows(
        _repartition_by_host(links, client), download, _DOWNLOAD_SCHEMA
    )
    return downloads.withColumn("folder", lit(folder))


def _repartition_by_host(requests: DataFrame, client: WebClient) -> DataFrame:
    n_partitions = int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt = pmod(xxhash64("url"), client.tasks_per_host)
    return requests.repartition(n_partitions, substring_index("url", "/", 3), salt)


def _save_download(chunks: Iterator[bytes], folder: str, link: dict) -> tuple[str, int]:
    """Write a download to a hidden temporary file and rename it once complete.

    The final name has a hash of the URL and content, plus the detected format's extension. This
    makes downloads idempotent and stops same-named files or new versions from overwriting others.
    """
    fs, folder = resolve_file_system(folder)
    fs.create_dir(folder)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.part"
    digest = hashlib.sha256(link["mrf_url"].encode())
    signature = b""
    try:
        with fs.open_output_stream(temp_path) as file:
            for chunk in chunks:
                file.write(chunk)
                digest.update(chunk)
                signature += chunk[: SNIFF_BYTES - len(signature)]
        name = f"{link['stem']}_{digest.hexdigest()[:12]}.{_detect_file_extension(signature)}"
        if not fs.get_file_info(f"{folder}/{name}").is_file:
            fs.move(temp_path, f"{folder}/{name}")
    finally:
        if fs.get_file_info(temp_path).is_file:
            fs.delete_file(temp_path)
    return name, fs.get_file_info(f"{folder}/{name}").size


def _detect_file_extension(signature: bytes) -> str:
    for extension, pattern in FORMAT_SIGNATURES.items():
        if re.search(pattern.encode(), signature):
            return extension
    return "bin"
