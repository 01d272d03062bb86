"""End-to-end CLI tests on realistic input directories and CSV files."""

import json

import pytest

from chargebook.cli import main
from chargebook.schema import REGISTRY_COLUMNS, TIDY_COLUMNS
from chargebook.storage.price_store import read_prices
from tests.building import (
    TALL_FILE,
    WIDE_FILE,
    make_download_folder,
    append_parquet_file,
    read_csv_parts,
    zipped,
)

DOWNLOADS = {
    "00-1234567_wide.csv": WIDE_FILE,
    "tall (1).zip": zipped({"inner.csv": TALL_FILE}),
    "broken.zip": "no archive",
    ".hidden.csv": WIDE_FILE,
}


@pytest.fixture
def run(spark, capsys):
    """Return a helper that runs a command, checks its exit status and returns stdout + stderr."""

    def run_command(*args, status: int = 0) -> str:
        assert main([str(arg) for arg in args]) == status
        captured = capsys.readouterr()
        return captured.out + captured.err

    return run_command


@pytest.fixture(scope="module")
def raw(tmp_path_factory):
    return make_download_folder(tmp_path_factory.mktemp("raw"), DOWNLOADS)


@pytest.fixture(scope="module")
def store(spark, raw, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("tables") / "charges"
    assert main(["parse", raw, "--store", str(store_dir)]) == 0
    return store_dir


def test_inspect_single_file(run, raw):
    output = run("inspect", f"{raw}/00-1234567_wide.csv")
    assert (
        "Alder Wide" in output
        and "ledger|east|wing" in output
        and "Alder Tall" not in output
    )


def test_inspect_lists_payers_from_column_headers(run, raw):
    assert "|CIGNA west " in run("inspect", f"{raw}/00-1234567_wide.csv", "--columns")


def test_latest_flag_excludes_older_file_versions(spark, run, tmp_path):
    dates = {
        "older.csv": "12/1/2025",
        "newer.csv": "2026-01-01",
        "undated.csv": "lately",
    }
    versions = [
        {"source_file": name, "last_updated_on": date} for name, date in dates.items()
    ]
    append_parquet_file(spark, tmp_path, "charges", versions)
    sql = "SELECT source_file FROM charges"
    output = run("query", sql, "--store", tmp_path / "charges.parquet", "--latest")
    assert [name for name in dates if name in output] == ["newer.csv"]


def test_profile_reports_corrupt_file_and_continues(run, raw, tmp_path, caplog):
    run("profile", raw, "--csv", tmp_path / "out")
    _, rows = read_csv_parts(tmp_path / "out")
    assert [row[2:6] for row in rows] == [
        ["ok", "wide", "18", "2"],
        ["failed", "", "", ""],
        ["ok", "tall", "15", "3"],
    ]
    assert "broken.zip" in caplog.text


def test_report_lists_hospitals_by_name_with_totals(run, store, caplog):
    output = run("report", "--store", store)
    assert output.index("Alder Tall") < output.index("Alder Wide")
    assert "2 hospitals, 21 prices." in caplog.text


def test_query_limits_displayed_rows_and_exports_all_rows(run, store, tmp_path):
    (tmp_path / "all.sql").write_text("SELECT * FROM charges;\n")
    assert (
        run("query", "SELECT * FROM charges", "--store", store, "--limit", 3).count(
            "Alder"
        )
        == 3
    )
    run(
        "query",
        "--file",
        tmp_path / "all.sql",
        "--store",
        store,
        "--csv",
        tmp_path / "out",
    )
    header, rows = read_csv_parts(tmp_path / "out")
    assert (tuple(header), len(rows)) == (TIDY_COLUMNS, 21)


def test_named_queries_run_on_a_store(run, store):
    assert "payer_medians" in run("list")
    assert "1210.75" in run("run", "payer_medians", "--tables", store.parent)


def test_renormalise_applies_new_rules_to_stored_prices(spark, run, store, tmp_path):
    rules_path = tmp_path / "rules.json"
    rules_path.write_text('[{"name": "Birch Group", "words": ["birch"]}]')
    run(
        "renormalise",
        "--store",
        store,
        "--into",
        tmp_path / "new",
        "--payer-rules",
        rules_path,
    )
    payers = {
        row.payer_name for row in read_prices(spark, str(tmp_path / "new")).collect()
    }
    assert payers == {None, "Cigna", "Birch Group"}


def test_history_lists_all_files_and_unrecognised_payers(run, store):
    lines = [
        line.split("\t")[1:4] for line in run("history", "--store", store).splitlines()
    ]
    assert lines[1:] == [
        [".hidden.csv", "ignored", ""],
        ["00-1234567_wide.csv", "parsed", ""],
        ["broken.zip", "failed", "bad_zip"],
        ["tall (1).zip", "parsed", ""],
    ]
    assert "1\tBirch Mutual\t6" in run("history", "--store", store, "--payers")


def test_compact_logs_directory_for_external_readers(run, store, caplog):
    assert "tall (1).zip" in run("compact", "--store", store)
    assert f"{store}/prices holds just the current prices" in caplog.text


def test_named_queries_accept_payer_rules_and_noise_words(spark, run, tmp_path):
    rule = {"name": "Birch Trust Group", "words": ["bt"]}
    (tmp_path / "rules.json").write_text(
        json.dumps({"rules": [rule], "noise_words": ["trust"]})
    )
    append_parquet_file(spark, tmp_path, "tall_rows", [{"payer_name": "BT gold"}])
    options = ("--tables", tmp_path, "--payer-rules", tmp_path / "rules.json")
    assert "birch group" in run("run", "payer_join_keys", *options)
    assert "applies no payer rules" in run("run", "money_values", *options, status=1)


def test_validate_quarantines_invalid_rows(spark, run, tmp_path):
    rows = [
        {"rate_dollar": -1.0, "hospital_ein": "1"},
        {"rate_percent": 5.0, "payer_name": "A"},
    ]
    append_parquet_file(spark, tmp_path, "charges", rows)
    run(
        "validate", "--store", tmp_path / "charges.parquet", "--out", tmp_path / "aside"
    )
    (row,) = spark.read.parquet(str(tmp_path / "aside")).collect()
    assert row.broken_rules == ["bad_payer", "negative", "bad_ein"]


def test_sample_writes_first_prices_per_hospital(run, raw, tmp_path):
    run("sample", raw, "--out", tmp_path, "--per-hospital", 2)
    header, rows = read_csv_parts(max((tmp_path / "editions").iterdir()))
    assert tuple(header) == TIDY_COLUMNS
    assert [(row[0], row[9]) for row in rows] == [
        ("Alder Tall", "gross"),
        ("Alder Tall", "discounted_cash"),
        ("Alder Wide", "gross"),
        ("Alder Wide", "discounted_cash"),
    ]


def test_parse_json_is_idempotent_and_skips_truncated_files(spark, run, tmp_path):
    codes = [{"code": "1", "type": "rev"}]
    item = {"code_information": codes, "standard_charges": [{"minimum": 5}]}
    text = json.dumps(
        {"standard_charge_information": [item, item], "hospital_name": "Alder"}
    )
    # Deliberately truncate one file after its last complete item.
    raw_dir = make_download_folder(
        tmp_path / "raw", {"whole.json": text, "cut.json": text[:-5]}
    )
    for _ in range(2):
        run("parse-json", raw_dir, "--store", tmp_path / "store")
    prices = read_prices(spark, str(tmp_path / "store"))
    rows = prices.select(
        "source_file", "hospital_name", "code_type", "rate_dollar"
    ).collect()
    assert rows == [("whole.json", "Alder", "RC", 5.0)] * 2


def test_watch_parses_files_in_directory(spark, run, raw, tmp_path):
    run("watch", raw, "--store", tmp_path)
    assert read_prices(spark, str(tmp_path)).count() == 21


def test_refresh_rerun_produces_same_summary(spark, run, raw, tmp_path):
    (tmp_path / "sites.csv").write_text("hospital_name,domain\nAlder Group,a.example\n")
    pointer_file = "mrf: /00-1234567_wide.ashx\nmrf: /b.csv"
    append_parquet_file(spark, tmp_path, "pointer_responses", [{"body": pointer_file}])
    responses = tmp_path / "pointer_responses.parquet"
    inputs = ("--sites", tmp_path / "sites.csv", "--responses", responses)
    (tmp_path / "rules.json").write_text(
        '[{"name": "Birch Group", "words": ["birch"]}]'
    )
    inputs += ("--payer-rules", tmp_path / "rules.json")
    for attempt in ("first", "second"):
        run(
            "refresh",
            raw,
            *inputs,
            "--out",
            tmp_path / "run",
            "--csv",
            tmp_path / attempt,
        )
        assert read_csv_parts(tmp_path / attempt)[1] == [
            ["2", "2", "1", "2", "1", "21", "2", "21"]
        ]

    stored_rows = read_prices(spark, str(tmp_path / "run/charges")).collect()
    _, sample_rows = read_csv_parts(max((tmp_path / "run/sample/editions").iterdir()))
    assert {row[7] or None for row in stored_rows + sample_rows} == {
        None,
        "Cigna",
        "Birch Group",
    }

    _, rows = read_csv_parts(max((tmp_path / "run/registry/editions").iterdir()))
    registry_entry = dict(zip(REGISTRY_COLUMNS, rows[0]))
    assert registry_entry["system"] == "Alder Group"
    assert registry_entry["local_path"] == f"{raw}/00-1234567_wide.csv"


def test_invalid_input_exits_with_error_message(run, store, tmp_path):
    missing_path = tmp_path / "nowhere"
    discovery_inputs = (
        "--sites",
        missing_path,
        "--responses",
        missing_path,
        "--registry",
        missing_path,
    )
    cases = {
        ("discover", *discovery_inputs): "list of sites",
        ("profile", tmp_path): "no CSV, text or zip price files",
        ("report", "--store", missing_path): "No prices are stored",
        ("query", "SELEC 1", "--store", store): "The SQL is faulty",
        ("query", "SELECT nothing FROM charges", "--store", store): "The SQL is faulty",
        (
            "query",
            "SELECT int(setting) FROM charges",
            "--store",
            store,
        ): "The query failed",
        ("query", "SELECT 1", "--store", store, "--csv", tmp_path): "already exists",
        ("run", "nothing", "--tables", tmp_path): "no query named",
        ("run", "payer_medians", "--tables", tmp_path): "table charges is missing",
    }
    for args, message in cases.items():
        assert message in run(*args, status=1)
