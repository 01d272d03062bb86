"""Reporting, ad hoc query and validation jobs for the tidy table."""

from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from chargebook.analysis.reports import summarise_hospitals
from chargebook.errors import JobError
from chargebook.plans.progress import log
from chargebook.quality.table_checks import count_violations, find_invalid_rows
from chargebook.session import checkpoint_with_metrics
from chargebook.storage.csv_sheets import write_csv
from chargebook.storage.folders import write_parquet

MAX_DISPLAY_ROWS = 50

# Example query: median negotiated rate for a mid-level office visit, by hospital and payer.
OFFICE_VISIT_SQL = """
    SELECT hospital_name, payer_name, median(rate_dollar) AS med, count(*) AS n
    FROM charges
    WHERE rate_type = 'negotiated' AND code = '99213'
    GROUP BY hospital_name, payer_name
    ORDER BY hospital_name, n DESC, payer_name
"""


def report_hospitals(prices_df: DataFrame) -> DataFrame:
    """Return one summary row per hospital, sorted by name, and log the totals."""
    report_df, metrics = checkpoint_with_metrics(
        summarise_hospitals(prices_df), hospitals=count("*"), rows=F.sum("n_rows")
    )
    if not metrics["hospitals"]:
        raise JobError("No prices are stored. Parse some price files first.")
    log.info(
        "%s hospitals, %s prices.", f"{metrics['hospitals']:,}", f"{metrics['rows']:,}"
    )
    return report_df.orderBy("hospital_name")


def run_sql(prices_df: DataFrame, sql: str) -> DataFrame:
    """Run a Spark SQL query with the tidy table registered as the ``charges`` temp view."""
    prices_df.createOrReplaceTempView("charges")
    try:
        return prices_df.sparkSession.sql(sql)
    except AnalysisException as error:
        raise JobError(f"The SQL is faulty: {_first_line(error)}") from error


def write_or_show(
    df: DataFrame, csv_folder: str | None = None, limit: int = MAX_DISPLAY_ROWS
) -> None:
    """Write all rows as CSV if ``csv_folder`` is set, otherwise show the first ``limit`` rows."""
    try:
        if csv_folder:
            write_csv(df, csv_folder)
        else:
            df.show(limit, truncate=False)
    except PySparkException as error:
        raise JobError(f"The query failed: {_first_line(error)}") from error


def print_all(df: DataFrame) -> None:
    """Print all rows as tab-separated values, fetching one partition at a time."""
    print(*df.columns, sep="\t")
    for row in df.toLocalIterator():
        print(*("" if value is None else value for value in row), sep="\t")


def _first_line(error: Exception) -> str:
    return str(error).strip().partition("\n")[0]


def validate(prices_df: DataFrame, quarantine_folder: str) -> DataFrame:
    """Write invalid rows to a new quarantine folder and return violation counts per file."""
    write_parquet(find_invalid_rows(prices_df), quarantine_folder)
    log.info("Rows that break a rule are in %s.", quarantine_folder)
    return count_violations(prices_df)
