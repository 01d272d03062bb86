"""Tests for the queries on downloaded files, which have no pure SQL reference implementation.

Expected results come from decoding the same downloads with Python's zip, CSV and JSON readers.
Prices are then extracted from the CSV records by the DuckDB queries for large files.
"""

import csv
import io
import json
import os
import zipfile
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chargebook.parsing import duckdb_sql as parsing_sql
from chargebook.parsing import queries as parsing
from chargebook.plans import duckdb_sql as plans_sql
from chargebook.plans import queries as plans
from chargebook.plans.parse import read_json_files
from chargebook.provenance import duckdb_sql as provenance_sql
from chargebook.schema import REGISTRY_COLUMNS, TIDY_COLUMNS
from chargebook.sources.tables import SCHEMAS
from chargebook.streaming import queries as streaming
from tests.building import parse_csv_rows, raw_files
from tests.comparing import as_rows, assert_same_rows, run_duckdb


def query_rows_by_key(sql: str, tables: str, key: str = "file_name") -> dict:
    return {row[key]: row for row in run_duckdb(sql, tables).to_pylist()}


def open_archive(content: bytes) -> zipfile.ZipFile | None:
    return (
        zipfile.ZipFile(io.BytesIO(content))
        if zipfile.is_zipfile(io.BytesIO(content))
        else None
    )


@pytest.fixture(scope="module")
def downloads(tables) -> dict:
    """Return each download with its metadata, zip ``member`` and, if accepted, parsed ``rows``."""
    sql = f"FROM raw_files JOIN ({parsing_sql.RAW_FOLDER_LISTING}) USING (file_name)"
    files = query_rows_by_key(sql, tables)
    for file in files.values():
        content, file["member"] = file["content"], None
        if file["suffix"] == "zip":
            archive, content = open_archive(content), b""
            for name in reversed(archive.namelist() if archive else []):
                name_matches = "standardcharges" in "".join(
                    filter(str.isalpha, name.lower())
                )
                is_tabular = name.lower().endswith((".csv", ".txt"))
                if is_tabular and name_matches >= file.get("is_named", False):
                    content, file["member"], file["is_named"] = (
                        archive.read(name),
                        name,
                        name_matches,
                    )
        file["rows"] = (
            parse_csv_rows(content.decode("utf-8-sig", "replace"))
            if file["accepted"]
            else []
        )
    return files


@pytest.fixture(scope="module")
def accepted(downloads) -> dict:
    return {name: file for name, file in downloads.items() if file["accepted"]}


@pytest.fixture(scope="module")
def decoded(tables, accepted, tmp_path_factory) -> str:
    """Return a tables directory with ``mrf_records`` replaced by the decoded downloads."""

    def to_csv_record(cells: list[str]) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, quoting=csv.QUOTE_ALL, lineterminator="").writerow(cells)
        return buffer.getvalue()

    tables_dir = tmp_path_factory.mktemp("decoded")
    records = [
        {
            "source_file": name,
            "record_no": record_no,
            "record_text": to_csv_record(cells),
        }
        for name, file in accepted.items()
        for record_no, cells in enumerate(file["rows"])
    ]
    pq.write_table(pa.Table.from_pylist(records), tables_dir / "mrf_records.parquet")
    for name in SCHEMAS.keys() - {"mrf_records"}:
        (tables_dir / f"{name}.parquet").symlink_to(
            os.path.abspath(f"{tables}/{name}.parquet")
        )
    return str(tables_dir)


def get_layouts(tables: str) -> dict:
    sql = f"FROM ({parsing_sql.FILE_LAYOUTS}) WHERE header_no IS NOT NULL"
    return query_rows_by_key(sql, tables, "source_file")


def data_rows(rows: list[list[str]], layout: dict) -> list[tuple]:
    numbered_rows = list(enumerate(rows))[layout["header_no"] + 1 :]
    return [
        (record_no, cells)
        for record_no, cells in numbered_rows
        if "".join(cells).strip()
    ]


@pytest.mark.parametrize(
    "query", [plans.parse_raw_folder, streaming.stream_parse_files]
)
def test_stored_prices(spark, tables, decoded, query):
    assert_same_rows(
        query(spark, tables), run_duckdb(plans_sql.PARSE_LARGE_FILES, decoded)
    )


def test_zip_member_selection(spark, tables, downloads):
    result = parsing.zip_member_choice(spark, tables).select(
        "file_name", "chosen_member"
    )
    expected = {
        name: file["member"]
        for name, file in downloads.items()
        if file["suffix"] == "zip"
    }
    assert_same_rows(result, expected.items())


def test_data_records(spark, tables, accepted, decoded):
    expected = [
        (name, *row)
        for name, layout in get_layouts(decoded).items()
        for row in data_rows(accepted[name]["rows"], layout)
    ]
    assert_same_rows(parsing.csv_data_records(spark, tables), expected)


def test_file_profiles(spark, tables, accepted, decoded):
    def build_profile(
        origin: str, name: str, size: int, rows: list, layout: dict | None
    ) -> tuple:
        if layout is None:
            return origin, name, size, "failed", None, None, None, None
        widths = [len(cells) for _, cells in data_rows(rows, layout)]
        n_ragged = len(widths) - widths.count(layout["n_columns"])
        return (
            origin,
            name,
            size,
            "ok",
            layout["layout"],
            layout["n_columns"],
            len(widths),
            n_ragged,
        )

    raw_layouts = get_layouts(decoded)
    mrf_layouts = get_layouts(tables)
    file_text_sql = """SELECT source_file AS file_name, string_agg(record_text || chr(10), ''
        ORDER BY record_no) AS text FROM mrf_records GROUP BY ALL"""
    expected = [
        build_profile(
            "raw_files", name, len(file["content"]), file["rows"], raw_layouts.get(name)
        )
        for name, file in accepted.items()
    ] + [
        build_profile(
            "mrf_records",
            name,
            len(text.encode()),
            parse_csv_rows(text),
            mrf_layouts.get(name),
        )
        for name, text in as_rows(run_duckdb(file_text_sql, tables))
    ]
    assert_same_rows(plans.profile_files(spark, tables), expected)


def test_inspect_files_reports_metadata(spark, tables, accepted, decoded):
    sql = f"""
        WITH {parsing_sql.FILE_TABLES},
        wide AS (
            SELECT source_file, count(DISTINCT payer_name) AS n_payers,
                count(DISTINCT (payer_name, plan_name)) FILTER (payer_name IS NOT NULL) AS n_plans,
                count(payer_name) AS n_payer_columns,
                coalesce(list(column_name ORDER BY column_no) FILTER (role = 'unknown'), [])
            FROM wide_columns GROUP BY source_file
        )
        SELECT source_file, stated_name, last_updated_on, version, layout, header_no, n_columns,
            wide.* EXCLUDE source_file
        FROM headers LEFT JOIN stated USING (source_file) LEFT JOIN wide USING (source_file)
    """
    metadata = {name: fields for name, *fields in as_rows(run_duckdb(sql, decoded))}
    expected = [
        (name, len(file["content"]), file["member"], *metadata.get(name, [None] * 10))
        for name, file in accepted.items()
    ]
    assert_same_rows(parsing.inspect_files(spark, tables), expected)


def test_accepted_files_without_prices_are_parse_failures(
    spark, tables, accepted, decoded
):
    parsed = query_rows_by_key(plans_sql.PARSE_LARGE_FILES, decoded, "source_file")
    expected = [
        (name, file["mrf_url"]) for name, file in accepted.items() if name not in parsed
    ]
    assert_same_rows(parsing.parse_failures(spark, tables).drop("reason"), expected)


def test_run_history(spark, tables, downloads, decoded):
    sql = f"SELECT source_file, count(*) FROM ({plans_sql.PARSE_LARGE_FILES}) GROUP BY ALL"
    price_counts = dict(as_rows(run_duckdb(sql, decoded)))
    loaded_files = set(query_rows_by_key("FROM charges", tables, "source_file"))
    expected = []
    for run_no, (name, file) in product((1, 2), downloads.items()):
        if file["accepted"] and name in price_counts.keys() - loaded_files:
            expected.append((run_no, name, "parsed", price_counts[name]))
            loaded_files.add(name)
        else:
            outcome = "skipped" if name in loaded_files else "failed"
            expected.append(
                (run_no, name, outcome if file["accepted"] else "ignored", 0)
            )
    history = plans.parse_run_history(spark, tables)
    assert_same_rows(
        history.select("run_no", "file_name", "outcome", "n_rows"), expected
    )


def is_included(row: dict) -> bool:
    return row["include"].strip().lower() in ("yes", "y", "true", "1")


def verified(row: dict, downloads: dict, inventory: dict) -> dict:
    """Return the expected registry row after download verification."""
    is_verified = (
        row["status"] == "ok" and row["local_path"].split("/")[-1] in downloads
    )
    matching_downloads = [
        (file["fetched_at"], name)
        for name, file in downloads.items()
        if file["mrf_url"] == row["mrf_url"]
    ]
    if is_verified or not (
        is_included(row) and row["mrf_url"].strip() and matching_downloads
    ):
        return row
    fetched_at, name = max(matching_downloads)
    file_format = inventory[name]["sniffed_format"]
    archive = open_archive(downloads[name]["content"])
    zip_note = (
        archive
        and f"zip contains {[e.filename for e in archive.filelist if not e.is_dir()]}"
    )
    return row | {
        "file_format": row["file_format"] if file_format == "unknown" else file_format,
        "local_path": f"data/raw/{name}",
        "bytes": str(inventory[name]["size_bytes"]),
        "sha256": inventory[name]["sha256"],
        "fetched_at": f"{fetched_at:%Y-%m-%dT%H:%M:%S}+00:00",
        "status": "ok-but-unknown" if file_format == "unknown" else "ok",
        "notes": "; ".join(filter(None, [row["notes"], zip_note])),
    }


def test_verified_registry(spark, tables, downloads):
    inventory = query_rows_by_key(provenance_sql.FILE_INVENTORY, tables)
    rows = run_duckdb(f"FROM {provenance_sql.NAMED_ROWS}", tables).to_pylist()
    result = plans.fetch_verify_sources(spark, tables)
    assert result.columns == ["row_no", *REGISTRY_COLUMNS]
    assert_same_rows(
        result, [verified(row, downloads, inventory).values() for row in rows]
    )


def test_full_refresh(spark, tables, downloads, accepted, decoded):
    inventory = query_rows_by_key(provenance_sql.FILE_INVENTORY, tables)
    discovered = run_duckdb(plans_sql.DISCOVER_SOURCES, tables).to_pylist()
    registry = [verified(row, downloads, inventory) for row in discovered]
    prices = run_duckdb(plans_sql.PARSE_LARGE_FILES, decoded)
    n_parsed = len(prices["source_file"].unique())
    assert plans.full_refresh_run(spark, tables).first().asDict() == {
        "registry_rows": len(registry),
        "included_rows": sum(map(is_included, registry)),
        "ok_rows": sum(row["status"] == "ok" for row in registry),
        "files_parsed": n_parsed,
        "files_failed": len(accepted) - n_parsed,
        "tidy_rows": len(prices),
        "hospitals": len(prices["hospital_name"].unique()),
        "sample_rows": len(run_duckdb(plans_sql.SAMPLE_EXPORT, decoded)),
    }


def json_rates(charge: dict) -> list[dict]:
    fields = zip(
        ("gross", "discounted_cash", "min", "max"),
        ("gross_charge", "discounted_cash", "minimum", "maximum"),
    )
    rates = [
        {"rate_type": rate_type, "rate_dollar": charge.get(key)}
        for rate_type, key in fields
    ]
    for entry in charge.get("payers_information", []):
        if entry.get("payer_name"):
            payer = entry | {"contracting_method": entry.get("methodology")}
            negotiated = {
                "rate_type": "negotiated",
                "rate_dollar": entry.get("standard_charge_dollar"),
                "rate_percent": entry.get("standard_charge_percentage"),
            }
            estimated = {
                "rate_type": "estimated",
                "rate_dollar": entry.get("estimated_amount"),
            }
            rates += [payer | negotiated, payer | estimated]
    return [
        rate
        for rate in rates
        if {rate["rate_dollar"], rate.get("rate_percent")} != {None}
    ]


def test_json_prices(spark, tables, downloads):
    def strip_strings(fields: dict) -> dict:
        return {
            k: v.strip() or None if isinstance(v, str) else v for k, v in fields.items()
        }

    expected = []
    for name, file in downloads.items():
        try:
            text = (
                file["content"].decode("utf-8-sig") if file["suffix"] == "json" else ""
            )
            document = json.loads(text, object_hook=strip_strings)
        except ValueError:
            continue
        file_fields = dict(
            document, hospital_ein=file["hospital_ein"], source_file=name
        )
        for item in document["standard_charge_information"]:
            codes = [entry for entry in item["code_information"] if entry.get("code")]
            for code, charge in product(codes, item["standard_charges"]):
                code_type = (code.get("type") or "unknown").upper()
                row = file_fields | item | charge | code | {"code_type": code_type}
                expected += [
                    map((row | rate).get, TIDY_COLUMNS) for rate in json_rates(charge)
                ]
    assert expected
    assert_same_rows(plans.json_file_prices(spark, tables), expected)


def test_malformed_json_files_are_logged_and_skipped(spark, caplog):
    unnamed_payers = [{"estimated_amount": 1}, None]
    charge = {"minimum": 0, "maximum": "$1,200", "payers_information": unnamed_payers}
    item = {
        "code_information": [{"code": 7}, {"type": "CPT"}],
        "standard_charges": [charge, {}],
    }
    text = json.dumps(
        {"standard_charge_information": [item, {}, None], "hospital_name": " "}
    )
    # These files are intentionally malformed.
    malformed = {
        "cut.json": text[:-1],
        "twice.json": text + text,
        "list.json": f"[{text}]",
        "latin.json": text.replace('" "', '"é"').encode("latin-1"),
        "empty.json": "",
    }
    files = raw_files(
        spark, {"a.b.JSON": "\N{BYTE ORDER MARK}" + text, "a.csv": text, **malformed}
    )
    prices = read_json_files(files).select(
        "hospital_name", "code", "code_type", "rate_dollar"
    )
    assert_same_rows(
        prices, [("a.b", "7", "UNKNOWN", 0.0), ("a.b", "7", "UNKNOWN", 1200.0)]
    )
    assert all(name in caplog.text for name in malformed)
