"""Tests for fetching pointer files and downloading price files, using in-memory fake sites."""

import hashlib
import io
import sys
from dataclasses import dataclass
from http.client import HTTPResponse
from types import SimpleNamespace
from urllib.error import HTTPError

import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import lit

from chargebook.plans.sources import (
    discover,
    fetch,
    verify_downloads,
    fetch_pointer_files,
)
from chargebook.provenance.registry import RegistryStore
from chargebook.sources.locations import load_input_table
from chargebook.sources.raw_files import list_files
from chargebook.sources.web import DownloadError, WebClient
from tests.building import TALL_FILE, WIDE_FILE, as_bytes, table, zipped
from tests.comparing import assert_same_rows

cloudpickle.register_pickle_by_value(sys.modules[__name__])

URL = "https://a.example/a.csv"


@dataclass
class FakeUrlOpener:
    """Fake ``urlopen`` that truncates each response body to ``bytes_per_answer`` bytes, if set."""

    pages: dict
    bytes_per_answer: int | None = None
    etag: str = '"1"'
    can_resume: bool = True

    def __call__(self, request, timeout):
        if request.host == "down.example":
            raise TimeoutError
        if request.full_url not in self.pages:
            raise HTTPError(request.full_url, 404, "Not Found", None, None)
        status = 200
        body = as_bytes(self.pages[request.full_url])
        if self.can_resume and request.get_header("If-range") == self.etag:
            status = 206
            body = body[int(request.get_header("Range").strip("bytes=-")) :]
        headers = f"HTTP/1.1 {status} OK\r\nContent-Length: {len(body)}\r\nETag: {self.etag}\r\n\r\n"
        stream = io.BytesIO(headers.encode() + body[: self.bytes_per_answer])
        response = HTTPResponse(SimpleNamespace(makefile=lambda mode: stream))
        response.begin()
        response.url = request.full_url
        return response


def make_client(pages: dict, **opener_options) -> WebClient:
    return WebClient(pause=0, open_url=FakeUrlOpener(pages, **opener_options))


def test_interrupted_download_resumes_from_last_offset():
    client = make_client({URL: TALL_FILE}, bytes_per_answer=100)
    assert b"".join(client.blocks(URL)) == TALL_FILE.encode()


@pytest.mark.parametrize(
    "flaw", [{"can_resume": False}, {"etag": ""}, {"bytes_per_answer": 0}]
)
def test_interrupted_download_raises_if_not_resumable(flaw):
    client = make_client({URL: TALL_FILE}, **{"bytes_per_answer": 100} | flaw)
    with pytest.raises(DownloadError):
        list(client.blocks(URL))


def test_discovery_uses_latest_response(spark, tmp_path):
    domains = ["a.example", " a.example", "http://b.example/", "down.example", None]
    systems_df = table(
        spark, "health_systems", [{"domain": domain} for domain in domains]
    )
    folder = str(tmp_path / "responses")
    for file_name in ("old.csv", "a.csv"):
        fetch_pointer_files(
            systems_df,
            folder,
            make_client({"https://a.example/cms-hpt.txt": f"mrf: {file_name}"}),
        )

    responses_df = load_input_table(spark, folder, "pointer_responses")
    assert (
        responses_df.select("response_id").distinct().count()
        == responses_df.count()
        == 6
    )
    registry_df = discover(
        systems_df, responses_df, RegistryStore(spark, str(tmp_path / "registry"))
    )
    assert_same_rows(
        registry_df.select("mrf_url", "status").distinct(),
        [
            (URL, "discovered"),
            ("", "discovery-http-404"),
            ("", "discovery-error: TimeoutError"),
        ],
    )


def test_downloads_are_recorded_and_only_failures_are_retried(spark, tmp_path):
    pages = {
        "https://a.example/00-1234567_prices.ashx?id=1": WIDE_FILE,
        "https://a.example/00-1234567_prices.ashx?id=2": zipped({"a.csv": TALL_FILE}),
    }
    urls = [*pages, *pages, URL, "https://down.example/b.csv", "file:///etc/hostname"]
    rows = [
        {"hospital_name": "Alder", "include": "yes", "mrf_url": url} for url in urls
    ]
    rows.append(
        {
            "hospital_name": "Birch",
            "include": "no",
            "mrf_url": URL,
            "status": "left out",
        }
    )
    raw_dir = tmp_path / "raw"
    store = RegistryStore(spark, str(tmp_path / "registry"))

    def run_fetch(pages: dict, **options) -> list:
        initial_df = table(spark, "source_registry", rows)
        return sorted(
            fetch(
                spark, str(raw_dir), store, make_client(pages), initial_df, **options
            ).collect()
        )

    first_run = run_fetch(pages)
    assert [row.status for row in first_run] == [
        *["ok"] * 4,
        "download-http-404",
        "download-error: TimeoutError",
        "download-error: ValueError",
        "left out",
    ]
    assert first_run[0].sha256 == hashlib.sha256(WIDE_FILE.encode()).hexdigest()
    assert sorted((path.name[:18], path.suffix) for path in raw_dir.iterdir()) == [
        ("00-1234567_prices_", ".csv"),
        ("00-1234567_prices_", ".zip"),
    ]

    no_digests_df = store.read().withColumn("sha256", lit(""))
    other_store = RegistryStore(spark, str(tmp_path / "elsewhere"))
    verified_df = verify_downloads(
        list_files(spark, str(raw_dir)), other_store, no_digests_df, force=True
    )
    assert [row.sha256 for row in sorted(verified_df.collect())] == [
        row.sha256 for row in first_run
    ]

    assert [row.status for row in run_fetch({URL: TALL_FILE})][:5] == ["ok"] * 5
    run_fetch(pages | {URL: WIDE_FILE}, force=True)
    assert len(list(raw_dir.iterdir())) == 4
