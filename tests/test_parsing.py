"""Tests for unpivoting and normalisation, using small files with hand-checked prices."""

from collections import Counter
from operator import attrgetter

import pytest

from chargebook.functions.payers import PAYER_RULES
from chargebook.parsing import sampling
from chargebook.parsing.allowed_amounts import extract_file_allowed_amounts
from chargebook.parsing.columns import wide_columns
from chargebook.parsing.layouts import describe_files, summarise_layouts
from chargebook.parsing.normalise import normalise
from chargebook.parsing.sampling import sample_prices_per_hospital
from chargebook.parsing.unpivot import extract_file_prices, map_columns, unpivot
from chargebook.sources.price_files import RecordTableFiles, read_record_table_files
from tests.building import TALL_FILE, WIDE_FILE, records
from tests.comparing import assert_same_rows, executed_plan

FILES = {
    "00-1234567_wide.csv": WIDE_FILE,
    "0012345678_tall.csv": TALL_FILE,
    "items.csv": (
        "description,code|1,modifiers,billing_class,payer_name,standard_charge|gross,"
        "standard_charge|negotiated_amount\n"
        "Visit,1,,,A,100,60\n"
        "Visit, 1 ,,facility,B,$100.00,70\n"
        "Visit,1,25,facility,B,100,70\n"
        "Long visit,1,,facility,,0,80\n"
    ),
    "ragged.csv": (
        "standard_charge|gross,Description,code|9,code | 2,code|10,STANDARD_CHARGE | GROSS,"
        "standard_charge||,standard_charge|A|B|estimated_amount\n"
        "1,Short,9\n"
        "1,Long,9,2,10,5,6,7,8,9\n"
        "1,Long,9,2,10,5,6,7,8,9\n"
    ),
    "both_names.csv": (
        "description,code|1,payer_name,standard_charge|negotiated_amount,"
        "standard_charge|negotiated_dollar\n"
        "Visit,1,A,10,\n"
        "Visit,1,A,10,20\n"
    ),
}


@pytest.fixture(scope="module")
def files(spark):
    return RecordTableFiles(records(spark, FILES))


@pytest.fixture(scope="module")
def maps(files):
    return map_columns(files)


@pytest.fixture(scope="module")
def prices(files, maps):
    rows = unpivot(files.records(), maps).collect()
    return {name: [row for row in rows if row.source_file == name] for name in FILES}


def count_rates(rows) -> Counter:
    rate_key = attrgetter(
        "rate_type", "payer_name", "plan_name", "rate_dollar", "rate_percent"
    )
    return Counter(map(rate_key, rows))


def test_wide_record_yields_each_price_once_per_code(prices):
    wide_rows = prices["00-1234567_wide.csv"]
    code_counts = Counter((row.code, row.code_type) for row in wide_rows)
    assert code_counts == {("73721", "CPT"): 7, ("0610", "REV"): 7}
    assert set(count_rates(wide_rows)) == {
        ("gross", None, None, 2400.0, None),
        ("discounted_cash", None, None, 1500.0, None),
        ("min", None, None, 900.0, None),
        ("max", None, None, 2100.0, None),
        ("negotiated", "CIGNA west", "Open", 1210.75, None),
        ("negotiated", "Birch Mutual", "Gold", None, 55.0),
        ("estimated", "Birch Mutual", "Gold", 1320.0, None),
    }
    metadata = {
        (row.hospital_name, row.hospital_ein, row.last_updated_on) for row in wide_rows
    }
    assert metadata == {("Alder Wide", "00-1234567", "2026-03-01")}


def test_tall_and_wide_layouts_yield_same_prices(prices):
    first_code_rows = [
        row for row in prices["00-1234567_wide.csv"] if row.code == "73721"
    ]
    assert count_rates(prices["0012345678_tall.csv"]) == count_rates(first_code_rows)


def test_deduplicates_hospital_level_prices_per_item_keeping_first_billing_class(
    prices,
):
    gross_rows = [row for row in prices["items.csv"] if row.rate_type == "gross"]
    assert sorted(
        (row.record_no, row.billing_class, row.rate_dollar) for row in gross_rows
    ) == [
        (1, None, 100.0),
        (3, "facility", 100.0),
        (4, "facility", 0.0),
    ]
    assert len(prices["items.csv"]) == len(gross_rows) + 3


def test_parses_wide_file_with_ragged_rows_and_irregular_headers(prices):
    assert {
        (row.code, row.code_type, row.hospital_name) for row in prices["ragged.csv"]
    } == {("9", "UNKNOWN", "ragged")}
    assert count_rates(prices["ragged.csv"]) == {
        ("gross", None, None, 5.0, None): 2,
        ("negotiated", "", "", 6.0, None): 2,
        ("estimated", "A", "B", 7.0, None): 2,
    }


def test_legacy_column_is_ignored_when_current_column_exists(prices):
    assert [row.rate_dollar for row in prices["both_names.csv"]] == [20.0]


def test_normalisation_is_idempotent_and_same_during_or_after_unpivot(files, maps):
    inline_df = unpivot(files.records(), maps, PAYER_RULES)
    rows = inline_df.collect()
    assert_same_rows(normalise(unpivot(files.records(), maps)), rows)
    assert_same_rows(
        normalise(inline_df.sparkSession.createDataFrame(rows, inline_df.schema)), rows
    )
    get_labels = attrgetter(
        "description", "code_type", "setting", "payer_name", "contracting_method"
    )
    labels = set(map(get_labels, rows))
    assert ("Knee scan", "RC", "outpatient", "Cigna", "case rate") in labels


def test_assigns_role_to_every_wide_column(spark):
    roles = {
        "description": "plain",
        "standard_charge|gross": "plain",
        "Code | 1 | type": "plain",
        "standard_charge|A|B": "dollar",
        "standard_charge | A | B | PERCENT | extra": "percent",
        "standard_charge|A|B|contracting_method": "method",
        "standard_charge|A|B|negotiated_algorithm": "ignored",
        "count|A|B": "ignored",
        "standard_charge|A|B|stop_loss": "unknown",
        "estimated_amount|A|B": "unknown",
    }
    metadata_df = describe_files(
        RecordTableFiles(records(spark, {"a.csv": ",".join(roles)}))
    )
    assert (
        dict(wide_columns(metadata_df).select("column_name", "role").collect()) == roles
    )


def test_summarises_layouts_of_files_with_irregular_preambles(spark):
    header = "description,code|1,standard_charge|gross"
    contents = {
        "blank name.csv": f"hospital_name,HOSPITAL_NAME ,last_updated_on\nAlder, \n\n\n\n{header}",
        "padded.csv": "description, standard_charge|gross",
        "no header.csv": "hospital_name\nAlder",
        "lost opening.csv": "\n" * 9 + header,
    }
    df = records(spark, contents).where(
        "source_file != 'lost opening.csv' OR record_no = 9"
    )
    assert_same_rows(
        summarise_layouts(RecordTableFiles(df)),
        [
            ("blank name.csv", 5, 3, "wide", "blank name", None, None),
            ("padded.csv", 0, 2, "unknown", "padded", None, None),
            ("no header.csv", None, None, None, "Alder", None, None),
            ("lost opening.csv", None, None, None, "lost opening", None, None),
        ],
    )


def test_extracts_allowed_amounts_from_both_wide_header_formats_and_tall_files(spark):
    contents = {
        "wide.csv": (
            "description,code|1,median_amount|A|Gold,Count | A | Gold,"
            "standard_charge|B||10th_percentile,standard_charge|B||90th_percentile\n"
            "Visit,1,$50,12,90,80\n"
            "Short,2,N/A\n"
        ),
        "tall.csv": (
            "description,code|1,payer_name,median_amount,count\n"
            "Visit,1,C,70,1 through 10\n"
            "Visit,1, ,60,5\n"
        ),
    }
    df = extract_file_allowed_amounts(RecordTableFiles(records(spark, contents)))
    assert_same_rows(
        df.select(
            "payer_name",
            "plan_name",
            "rate_type",
            "rate_dollar",
            "n_claims",
            "in_order",
        ),
        [
            ("A", "Gold", "allowed_median", 50.0, 12, True),
            ("B", "", "allowed_p10", 90.0, None, False),
            ("B", "", "allowed_p90", 80.0, None, False),
            ("C", None, "allowed_median", 70.0, None, True),
        ],
    )


def test_sampling_continues_through_sparse_files_and_across_files(spark):
    header_lines = (
        "hospital_name\nAlder\ndescription,code|1,payer_name,standard_charge|gross\n"
    )
    duplicate_lines = "Visit,1,A,1\n" * 40
    contents = {
        "b.csv": header_lines + "Visit,1,A,3\nVisit,1,A,4\n",
        "a.csv": header_lines + duplicate_lines + "Visit,1,A,2",
    }
    files = RecordTableFiles(records(spark, contents))
    sample_df = sample_prices_per_hospital(files, map_columns(files), per_hospital=3)
    assert_same_rows(
        sample_df.select("position", "rate_dollar"), [(1, 1.0), (2, 2.0), (3, 3.0)]
    )


def test_sampling_stops_early_in_wide_file_and_skips_next_file(spark, monkeypatch):
    header = "description,code|1," + ",".join(
        f"standard_charge|P{n}|Plan" for n in range(50)
    )
    text = f"hospital_name\nAlder\n{header}\n" + ("Visit,1" + ",9" * 50 + "\n") * 300
    files = RecordTableFiles(records(spark, {"a.csv": text, "b.csv": text}))
    record_sources = []

    def spy_unpivot(records_df, maps):
        record_sources.extend(row.source_file for row in records_df.collect())
        return unpivot(records_df, maps)

    monkeypatch.setattr(sampling, "unpivot", spy_unpivot)
    assert (
        sample_prices_per_hospital(files, map_columns(files), per_hospital=100).count()
        == 100
    )
    assert record_sources == ["a.csv"] * 11


def test_wide_unpivot_plan_splits_once_without_python_sort_or_aggregate(
    spark, small_tables
):
    plan = executed_plan(
        extract_file_prices(read_record_table_files(spark, small_tables), "wide")
    )
    assert plan.count("split(record_text") == 1
    assert not any(node in plan for node in ("Python", "Arrow", "Sort", "Aggregate"))
