"""Builders for small synthetic inputs: table rows, and price files in wide and tall layouts."""

import csv
import io
import zipfile
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from chargebook.sources.tables import empty_table

NOON = datetime(2026, 7, 1, 12, tzinfo=UTC)

_DEFAULTS = {
    "charges": {
        "hospital_name": "Alder",
        "source_file": "alder.csv",
        "code": "10001",
        "code_type": "CPT",
        "rate_type": "negotiated",
    },
    "pointer_responses": {
        "domain": "a.example",
        "fetched_at": NOON,
        "status": 200,
        "base_url": "https://a.example/site/cms-hpt.txt",
    },
    "raw_files": {"fetched_at": NOON},
    "tall_rows": {
        "source_file": "alder.csv",
        "hospital_name": "Alder",
        "received_at": NOON,
    },
}
_AUTO_INCREMENT_COLUMNS = ("row_no", "row_id", "response_id", "upload_id")

# One item with two codes: four hospital-wide prices, a dollar rate, a percentage rate with an
# estimate, a payer without a contract, an unrecognized column, and a row without a code.
WIDE_FILE = """\
hospital_name,last_updated_on,version
Alder Wide,2026-03-01,3.0.0
description,code|1,code|1|type,code|2,code|2|type,setting,billing_class,standard_charge|gross,\
standard_charge|discounted_cash,standard_charge|min,standard_charge|max,\
standard_charge|CIGNA west|Open|negotiated_dollar,standard_charge|CIGNA west|Open|methodology,\
standard_charge|Birch Mutual|Gold|negotiated_percentage,\
standard_charge|Birch Mutual|Gold|methodology,standard_charge|Birch Mutual|Gold|estimated_amount,\
standard_charge|Humana|Basic|negotiated_dollar,ledger|east|wing
Knee  scan,73721,cpt,0610,Rev,OP,Facility,"$2,400.00",1500,900,2100,"$1,210.75",Case Rate,\
55%,% of charges,1320,,7
Coffee,,,,,,,3.50,,,,,,,,,,
"""

# The same item and prices under its first code, with one record per payer.
TALL_FILE = """\
hospital_name,last_updated_on,version
Alder Tall,3/2/2026,2.2.0
description,code|1,code|1|type,setting,billing_class,payer_name,plan_name,standard_charge|gross,\
standard_charge|discounted_cash,standard_charge|min,standard_charge|max,\
standard_charge|negotiated_dollar,standard_charge|negotiated_percentage,\
standard_charge|methodology,estimated_amount
Knee  scan,73721,CPT,OP,Facility,CIGNA west,Open,2400,1500,900,2100,1210.75,,Case Rate,
Knee  scan,73721,CPT,OP,Facility,Birch Mutual,Gold,2400.00,1500,900,2100,,55,% of charges,1320
Knee  scan,73721,CPT,OP,Facility,Humana,Basic,2400,1500,900,2100,N/A,,,
"""


def make_arrow_table(spark, table_name: str, rows: list[dict]) -> pa.Table:
    """Build an input table, filling missing values with sequential ids, defaults or nulls."""
    filled_rows = [
        {
            **dict.fromkeys(_AUTO_INCREMENT_COLUMNS, row_no),
            **_DEFAULTS.get(table_name, {}),
            **row,
        }
        for row_no, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(
        filled_rows, to_arrow_schema(empty_table(spark, table_name).schema)
    )


def table(spark, table_name: str, rows: list[dict]):
    return spark.createDataFrame(make_arrow_table(spark, table_name, rows))


def append_parquet_file(spark, folder, table_name: str, rows: list[dict]) -> None:
    """Append one Parquet file to ``table_name`` in ``folder``."""
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(spark, table_name, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def as_bytes(content: str | bytes) -> bytes:
    return content.encode() if isinstance(content, str) else content


def make_file_rows(files: dict[str, str | bytes]) -> list[dict]:
    return [
        {"file_name": name, "content": as_bytes(content)}
        for name, content in files.items()
    ]


def raw_files(spark, files: dict[str, str | bytes]):
    return table(spark, "raw_files", make_file_rows(files))


def make_record_rows(files: dict[str, str]) -> list[dict]:
    """Convert the lines of each file to ``mrf_records`` rows, in reverse order."""
    rows = [
        {"source_file": name, "record_no": record_no, "record_text": line}
        for name, text in files.items()
        for record_no, line in enumerate(text.splitlines())
    ]
    return rows[::-1]


def records(spark, files: dict[str, str]):
    return table(spark, "mrf_records", make_record_rows(files))


def make_download_folder(folder, files: dict[str, str | bytes]) -> str:
    folder.mkdir(exist_ok=True)
    for name, content in files.items():
        (folder / name).write_bytes(as_bytes(content))
    return str(folder)


def zipped(members: dict[str, str], compression: int = zipfile.ZIP_DEFLATED) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def parse_csv_rows(text: str) -> list[list[str]]:
    """Parse CSV text with the standard library reader."""
    csv.field_size_limit(1 << 30)
    return list(csv.reader(io.StringIO(text, newline="")))


def read_csv_parts(folder) -> tuple[list[str], list[list[str]]]:
    """Return the header and data rows of the CSV part files in ``folder``."""
    parts = [
        parse_csv_rows(part.read_bytes().decode())
        for part in sorted(folder.glob("part-*.csv"))
    ]
    return parts[0][0], [row for part in parts for row in part[1:]]


def evaluate(spark, column_fn, values: list, data_type: str = "string") -> list:
    """Apply a column function to ``values`` and return the results in input order."""
    df = spark.createDataFrame(
        list(enumerate(values)), f"number int, value {data_type}"
    )
    return [
        row[1] for row in sorted(df.select("number", column_fn(df["value"])).collect())
    ]


def with_read_counter(df):
    """Return an instrumented ``df`` and an accumulator counting the rows read across all jobs."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read
