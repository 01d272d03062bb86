"""Tests for parsing pointer file formats and preserving manual edits in the source registry."""

from datetime import timedelta
from pathlib import Path

import pytest

from chargebook.errors import JobError
from chargebook.plans.sources import discover, import_uploads, verify_downloads
from chargebook.provenance.discovery import PLACEHOLDER_NOTE, Discovery
from chargebook.provenance.pointers import parse_locations
from chargebook.provenance.registry import RegistryStore
from chargebook.schema import REGISTRY_COLUMNS
from tests.building import NOON, with_read_counter, read_csv_parts, table, zipped
from tests.comparing import assert_same_rows

SITE = "https://a.example"

# Synthetic pointer files, each with its expected locations as (name, file URL, page URL).
POINTER_FILES = {
    "blocks": (
        "location-name: A\nsource-page-url: /p\nmrf-url: /a.csv\n\n"
        "location-name: B\nmfr-url: b.zip",
        [("A", f"{SITE}/a.csv", "/p"), ("B", f"{SITE}/site/b.zip", None)],
    ),
    "double-spaced title case": (
        "\N{BYTE ORDER MARK}**A**\r\n\r\nLocation Name: A, Inc.\r\n\r\n"
        "MRF  URL: ../a\r\n\r\nContact: x",
        [("A", f"{SITE}/a", None)],
    ),
    "markdown": (
        "# Title\n__A__\n- Source: /p\n• **MRF:** /a\n* Source: /q\n"
        "**B**\n- `mrf_url`: //b.example/b",
        [("A", f"{SITE}/a", "/q"), ("B", "https://b.example/b", None)],
    ),
    "numbered under a shared page": (
        "**Ask us:**\n- Source Page: /p\n\n1. A\n   MRF: /a\n\nSource: /q\n2) B\n   MRF: /b\n3. C",
        [("A", f"{SITE}/a", "/p"), ("B", f"{SITE}/b", "/q")],
    ),
    "urls without names": (
        f"mrf: /a\nname:\n{SITE}/about\nmrf:\nmrf: http://[broken",
        [(None, f"{SITE}/a", None), (None, "http://[broken", None)],
    ),
    "json array": (
        '[1, "x", {"mrf": ""}, {"Location Name": " A ", "MRF_URL": "/a", "source": "p", "x": [1]}]',
        [(" A ", f"{SITE}/a", f"{SITE}/site/p")],
    ),
    "json object": (
        '\N{BYTE ORDER MARK} {"mrf": "/a", "x": 1, "x": 2}',
        [(None, f"{SITE}/a", None)],
    ),
    "json text that only quotes an object": ('["{\\"mrf\\": \\"/a\\"}"]', []),
    "two json values": ('{"mrf": "/a"}, {"mrf": "/b"}', []),
    "cut-off json": (
        f'[{{"mrf": "{SITE}/hpt/a"}}, {{',
        [(None, f"{SITE}/hpt/a", None)],
    ),
    "web page": (
        "<a href='HTTP://a.example/../Standard_Charges?'>x</a> "
        f"({SITE}/hptx) [{SITE}/price-transparency]",
        [
            (None, "HTTP://a.example/../Standard_Charges?", None),
            (None, f"{SITE}/price-transparency", None),
        ],
    ),
    "blank": (" \n", []),
}


@pytest.fixture(scope="module")
def found(spark):
    rows = [{"domain": case, "body": body} for case, (body, _) in POINTER_FILES.items()]
    responses_df = table(spark, "pointer_responses", rows)
    return sorted(parse_locations(responses_df.union(responses_df)).collect())


@pytest.mark.parametrize("case", POINTER_FILES)
def test_parses_locations_from_pointer_file(found, case):
    rows = [row for row in found if row.domain == case]
    assert [
        (row.name, row.mrf_url, row.source_page_url) for row in rows
    ] == POINTER_FILES[case][1]
    assert [row.position for row in rows] == list(range(1, len(rows) + 1))


def test_discovery_preserves_manual_edits_and_rows_of_failed_sites(spark, tmp_path):
    domains = [" a.example ", "refuses.example", "new.example", " "]
    sites_df = table(
        spark, "health_systems", [{"system": "S", "domain": name} for name in domains]
    )
    response_rows = [
        {"body": "name: Listed\nmrf: /kept.csv\n\nmrf: /new.zip"},
        {"domain": "refuses.example", "status": 403},
        {
            "domain": "refuses.example",
            "body": "mrf: /x",
            "fetched_at": NOON - timedelta(days=1),
        },
    ]
    responses_df = table(spark, "pointer_responses", response_rows)
    old_rows = [
        {"hospital_name": "Older", "mrf_url": f"{SITE}/kept.csv"},
        {
            "hospital_name": "Edited",
            "mrf_url": f"{SITE}/kept.csv",
            "include": "no",
            "notes": "shut",
        },
        {"hospital_name": "Gone", "mrf_url": f"{SITE}/gone.csv", "domain": "a.example"},
        {"hospital_name": "Pasted", "mrf_url": "by hand", "domain": "refuses.example"},
        {"hospital_name": "Elsewhere", "mrf_url": "other", "domain": "other.example"},
        {"hospital_name": " ", "mrf_url": "by hand"},
    ]
    registry_df = table(spark, "source_registry", old_rows)
    store = RegistryStore(spark, str(tmp_path))

    discover(sites_df, responses_df, store, registry_df)

    saved_rows = sorted(store.read().collect())
    assert [
        (r.hospital_name, r.include, r.file_format, r.status, r.notes)
        for r in saved_rows
    ] == [
        ("Edited", "no", "csv", "discovered", "shut"),
        ("S", "yes", "zip", "discovered", ""),
        ("Pasted", "", "", "", ""),
        ("S", "yes", "", "discovery-not-run", PLACEHOLDER_NOTE),
    ]
    dropped_df = (
        Discovery(sites_df, responses_df)
        .dropped(registry_df)
        .select("row_no", "reason")
    )
    expected_reasons = {
        1: "superseded",
        3: "url_gone",
        5: "domain_unlisted",
        6: "no_name",
    }
    assert dict(dropped_df.collect()) == expected_reasons


def test_registry_csv_round_trip_is_lossless(spark, tmp_path):
    notes = [
        " padded ",
        'say "no", twice',
        "a\r\nb",
        "a\rb",
        "a\nb",
        "back\\",
        "#",
        "é",
        '"',
        "",
    ]
    quoted_notes = ['"' + note.replace('"', '""') + '"' for note in notes]
    body = "\N{BYTE ORDER MARK}notes,extra,hospital_name,notes\r\n\r\n,, \n"
    body += "".join(
        f"old,x,#{i},{note},surplus\r" for i, note in enumerate(quoted_notes)
    )
    uploads_df = table(
        spark, "registry_uploads", [{"body": body}, {"body": ""}, {"body": "notes\nx"}]
    )
    store = RegistryStore(spark, str(tmp_path))

    imported_df = import_uploads(uploads_df, store)

    expected = [[f"#{i}", *[""] * 11, note] for i, note in enumerate(notes)]
    assert_same_rows(
        imported_df, [(1, i, *row) for i, row in enumerate(expected, start=1)]
    )
    assert [list(row[1:]) for row in sorted(store.read().collect())] == expected
    (snapshot_dir,) = Path(tmp_path, "editions").iterdir()
    assert read_csv_parts(snapshot_dir) == (list(REGISTRY_COLUMNS), expected)


def test_verification_saves_progress_and_restart_skips_verified_rows(
    spark, tmp_path, monkeypatch
):
    names = ("Alder", "Birch", "Cedar", "Damson")
    rows = [{"hospital_name": name, "mrf_url": name, "include": " Y"} for name in names]
    content = zipped({"a.csv": "", "children's.csv": ""})
    downloads = [
        {"file_name": name, "mrf_url": name, "content": content} for name in names
    ]
    files_df = table(spark, "raw_files", downloads)
    registry_df = table(spark, "source_registry", rows)
    store = RegistryStore(spark, str(tmp_path))
    original_save = store.save_progress

    def save_then_interrupt(*args):
        original_save(*args)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(store, "save_progress", save_then_interrupt)
        verify_downloads(files_df, store, registry_df, rows_per_save=2)
    assert 0 < store.read(registry_df).where("status = 'ok'").count() < len(names)

    note = """zip contains ['a.csv', "children's.csv"]"""
    assert [
        r.notes for r in verify_downloads(files_df, store, registry_df).collect()
    ] == [note] * 4

    forced_rows = verify_downloads(files_df, store, force=True, only="BIR").collect()
    assert {r.hospital_name for r in forced_rows if r.notes == f"{note}; {note}"} == {
        "Birch"
    }


def test_batched_verification_adds_no_reads_and_writes_one_snapshot(spark, tmp_path):
    names = [f"file{i}" for i in range(10)]
    read_counts = set()
    rows = [
        {"hospital_name": name, "mrf_url": name, "include": "yes"} for name in names
    ]
    downloads = [
        {"file_name": name, "mrf_url": name, "content": b"a,b"} for name in names
    ]
    for batch_size in (10, 1):
        df, read_counter = with_read_counter(table(spark, "raw_files", downloads))
        store = RegistryStore(spark, f"{tmp_path}/{batch_size}")
        verify_downloads(
            df, store, table(spark, "source_registry", rows), rows_per_save=batch_size
        )
        assert_same_rows(
            store.read().select("mrf_url", "status"), [(name, "ok") for name in names]
        )
        assert len(list(Path(tmp_path, f"{batch_size}/editions").iterdir())) == 1
        read_counts.add(read_counter.value)
    assert len(read_counts) == 1


def test_verification_raises_on_empty_registry(spark, tmp_path):
    with pytest.raises(JobError, match="registry is empty"):
        verify_downloads(
            table(spark, "raw_files", []), RegistryStore(spark, str(tmp_path))
        )


def test_moved_file_is_matched_by_name_or_ein_unless_ambiguous(spark):
    discovered = [
        ("ALDER", "a2"),
        ("Renamed", "001234567_b2"),
        ("Cedar", "c2"),
        ("Cedar", "c3"),
    ]
    registered = [("Alder", "a1"), ("Birch", "00-1234567_b1"), ("Cedar", "c1")]
    # South is no longer listed and must not match North's file; nor may West match East's.
    discovered += [("North", "11-1111111_n2"), ("Eastern", "22-2222222_e2")]
    registered += [("North", "11-1111111_n1"), ("South", "11-1111111_s1")]
    registered += [("East", "22-2222222_e1"), ("West", "22-2222222_w1")]
    body = "\n".join(
        f"name: {name}\nmrf: /{file_name}" for name, file_name in discovered
    )
    discovery = Discovery(
        table(spark, "health_systems", [{"domain": "a.example"}]),
        table(spark, "pointer_responses", [{"body": body}]),
    )
    rows = [
        {"hospital_name": name, "domain": "a.example", "mrf_url": f"{SITE}/{file_name}"}
        for name, file_name in registered
    ]
    moved_df = discovery.moved(table(spark, "source_registry", rows))
    assert_same_rows(
        moved_df.select("hospital_name", "new_url", "matched_by"),
        [
            ("Alder", f"{SITE}/a2", "name"),
            ("Birch", f"{SITE}/001234567_b2", "ein"),
            ("North", f"{SITE}/11-1111111_n2", "name"),
        ],
    )
