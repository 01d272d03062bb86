"""DuckDB reference queries that the tests use to verify the results of the Spark jobs."""

from chargebook.functions.duckdb_sql import (
    cleaned,
    split_csv_record,
    normalise_prices,
    url_format,
)
from chargebook.parsing.duckdb_sql import FILE_TABLES, TIDY_SELECT_LIST
from chargebook.provenance.duckdb_sql import POINTER_TABLES
from chargebook.schema import REGISTRY_COLUMNS

DISCOVER_SOURCES = f"""
    WITH {POINTER_TABLES},
    merged AS (
        SELECT coalesce(nullif(k.hospital_name, ''), nullif(l.name, ''), s.system) AS hospital_name,
            s.system, s.domain, coalesce(nullif(k.include, ''), 'yes') AS include, l.mrf_url,
            coalesce(nullif(l.source_page_url, ''), k.source_page_url) AS source_page_url,
            coalesce(nullif(k.file_format, ''), {url_format("l.mrf_url")}) AS file_format,
            k.local_path, k.bytes, k.sha256, k.fetched_at,
            coalesce(nullif(k.status, ''), 'discovered') AS status, k.notes
        FROM sites s JOIN locations l USING (response_id) LEFT JOIN known k ON k.mrf_url = l.mrf_url
        UNION ALL BY NAME
        SELECT k.* EXCLUDE row_no FROM sites s JOIN known k ON k.domain = s.domain
        WHERE n_locations = 0
        UNION ALL BY NAME
        SELECT system AS hospital_name, system, domain, 'yes' AS include, status,
            'discovery failed; open cms-hpt.txt in a browser and paste the mrf-url here' AS notes
        FROM sites ANTI JOIN known USING (domain) WHERE n_locations = 0
    )
    SELECT coalesce(COLUMNS(*), '') FROM merged
"""

_SHEET_CELL = r"""(?:"(?:[^"]|"")*"|[^,\r\n]*)"""
_SHEET_VALUES = ", ".join(
    f"coalesce(cells[len(names) + 1 - list_position(list_reverse(names), '{name}')], '') AS {name}"
    for name in REGISTRY_COLUMNS
)

REGISTRY_CSV_IMPORT = rf"""
    WITH sheets AS (
        SELECT upload_id, regexp_extract_all(
            ltrim(body, chr(65279)) || chr(10),
            '({_SHEET_CELL}(?:,{_SHEET_CELL})*)(?:\r\n|\r|\n)', 1
        ) AS records
        FROM registry_uploads
    ),
    records AS (
        SELECT upload_id, record_no, {split_csv_record("record")} AS cells
        FROM (
            SELECT upload_id, unnest(records) AS record,
                generate_subscripts(records, 1) AS record_no
            FROM sheets
        )
    ),
    named AS (
        SELECT upload_id, record_no, {_SHEET_VALUES}
        FROM records
        JOIN (SELECT upload_id, cells AS names FROM records WHERE record_no = 1) USING (upload_id)
        WHERE record_no > 1
    )
    SELECT upload_id,
        (row_number() OVER (PARTITION BY upload_id ORDER BY record_no))::int AS position,
        * EXCLUDE (upload_id, record_no)
    FROM named WHERE {cleaned("hospital_name")} IS NOT NULL
"""

PARSE_LARGE_FILES = (
    f"WITH {FILE_TABLES} SELECT {TIDY_SELECT_LIST} FROM ({normalise_prices('prices')})"
)

PARSE_FORCED_REFRESH = f"""
    WITH parsed AS MATERIALIZED ({PARSE_LARGE_FILES})
    SELECT * FROM parsed UNION ALL SELECT {TIDY_SELECT_LIST} FROM charges ANTI JOIN parsed USING (source_file)
"""

PARSE_INCREMENTAL = f"""
    WITH stored AS (
        SELECT {TIDY_SELECT_LIST} FROM charges
        UNION ALL SELECT * FROM ({PARSE_LARGE_FILES}) ANTI JOIN charges USING (source_file)
    )
    SELECT source_file, CASE
            WHEN source_file NOT IN (SELECT source_file FROM mrf_records) THEN 'kept'
            WHEN source_file IN (SELECT source_file FROM charges) THEN 'skipped'
            ELSE if(count(code) > 0, 'parsed', 'failed')
        END AS action,
        count(code) AS n_rows, count(DISTINCT payer_name) AS n_payers,
        max(rate_dollar) AS max_dollar
    FROM (SELECT source_file FROM charges UNION SELECT source_file FROM mrf_records)
    LEFT JOIN stored USING (source_file)
    GROUP BY source_file
"""

SAMPLE_EXPORT = f"""
    WITH {FILE_TABLES}
    SELECT (row_number() OVER (
        PARTITION BY hospital_name ORDER BY source_file, record_no, slot, rate_no
    ))::int AS position, {TIDY_SELECT_LIST}
    FROM ({normalise_prices("prices")})
    QUALIFY position <= 2000
"""

RENORMALISE_CHARGES = normalise_prices("charges")

HOSPITAL_REPORT = """
    SELECT hospital_name, max(last_updated_on) AS updated, count(*) AS n_rows,
        count(DISTINCT (code, code_type)) AS n_codes, count(DISTINCT payer_name) AS n_payers,
        count(DISTINCT plan_name) AS n_plans,
        count(*) FILTER (rate_type = 'negotiated') AS n_negotiated,
        count(*) FILTER (rate_type = 'estimated') AS n_estimated,
        round((median(rate_dollar) FILTER (rate_type = 'gross'))::decimal(38, 6), 2)::double
            AS median_gross
    FROM charges GROUP BY hospital_name
"""

CHARGES_SQL_QUERY = """
    SELECT hospital_name, payer_name, quantile_cont(rate_dollar, 0.5) AS med, count(*) AS n
    FROM charges WHERE (code, rate_type) = ('99213', 'negotiated') GROUP BY ALL
"""

CHARGES_VALIDATION = """
    SELECT source_file, count(*) AS n_rows, count(*) FILTER (a) AS n_bad_type,
        count(*) FILTER (b) AS n_bad_payer, count(*) FILTER (c) AS n_no_amount,
        count(*) FILTER (d) AS n_negative, count(*) FILTER (e) AS n_bad_ein,
        count(*) FILTER (a OR b OR c OR d OR e) AS n_invalid
    FROM (
        SELECT source_file, rate_type IN ('gross', 'discounted_cash', 'min', 'max') AS payerless,
            rate_type IN ('negotiated', 'estimated') AS per_payer,
            NOT (payerless OR per_payer) AS a,
            if(payerless, coalesce(payer_name, plan_name) IS NOT NULL,
                per_payer AND payer_name IS NULL) AS b,
            coalesce(rate_dollar, if(rate_type = 'negotiated', rate_percent, NULL)) IS NULL AS c,
            least(rate_dollar, rate_percent) < 0 AS d,
            NOT regexp_full_match(hospital_ein, '[0-9]{2}-[0-9]{7}') AS e
        FROM charges
    )
    GROUP BY ALL
"""
