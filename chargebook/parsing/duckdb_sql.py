"""DuckDB reference SQL for the parsing queries, used by the tests to verify Spark's results."""

from chargebook.functions.duckdb_sql import (
    NOT_WORD,
    parse_amount,
    strip_amount_symbols,
    cleaned,
    code_type,
    collapse_whitespace,
    split_csv_record,
    ein,
    known_code_type,
    payer,
    match_payer,
    strip_whitespace,
    suffix,
    normalise_term,
)

# Common table expressions that split mrf_records into cells and join each cell to its header.
FILE_TABLES = rf"""
    records AS MATERIALIZED (
        SELECT source_file, record_no, {split_csv_record("record_text")} AS cells FROM mrf_records
    ),
    cells AS MATERIALIZED (
        SELECT source_file, record_no, column_no, cell, {cleaned("cell")} AS value
        FROM (
            SELECT source_file, record_no, unnest(cells) AS cell,
                (generate_subscripts(cells, 1) - 1)::int AS column_no
            FROM records
        )
    ),
    metadata AS (
        SELECT source_file, lower(k.value) AS meta_key,
            arg_max_null(v.value, column_no) AS meta_value
        FROM cells k JOIN cells v USING (source_file, column_no)
        WHERE k.record_no = 0 AND v.record_no = 1 AND k.value IS NOT NULL
        GROUP BY ALL
    ),
    headers AS (
        SELECT source_file, record_no::int AS header_no, count(*)::int AS n_columns,
            CASE WHEN bool_or(lower(value) = 'payer_name') THEN 'tall'
                WHEN bool_or(starts_with(lower(cell), 'standard_charge|')) THEN 'wide'
                ELSE 'unknown' END AS layout
        FROM cells WHERE record_no <= 5
        GROUP BY source_file, record_no
        HAVING bool_or(lower(value) = 'description')
            AND bool_or(regexp_matches(lower(value), '^(code|standard_charge)'))
        QUALIFY record_no = min(record_no) OVER (PARTITION BY source_file)
    ),
    stated AS (
        SELECT source_file,
            max(meta_value) FILTER (meta_key = 'hospital_name') AS stated_name,
            max(meta_value) FILTER (meta_key = 'last_updated_on') AS last_updated_on,
            max(meta_value) FILTER (meta_key = 'version') AS version
        FROM metadata GROUP BY ALL
    ),
    layouts AS MATERIALIZED (
        SELECT source_file, header_no, n_columns, layout,
            coalesce(stated_name, regexp_replace(source_file, '(.)\.[^.]+$', '\1'))
                AS hospital_name,
            {ein("source_file")} AS hospital_ein, last_updated_on
        FROM (SELECT DISTINCT source_file FROM mrf_records)
        LEFT JOIN headers USING (source_file) LEFT JOIN stated USING (source_file)
    ),
    header_cells AS MATERIALIZED (
        SELECT source_file, layout, column_no, coalesce(value, '') AS column_name,
            list_transform(string_split(cell, '|'), lambda p: {strip_whitespace("p")}) AS pieces
        FROM cells JOIN layouts USING (source_file) WHERE record_no = header_no
    ),
    roles AS (
        SELECT *, lower(pieces[1]) AS head, lower(coalesce(pieces[4], '')) AS tail,
            ['additional_payer_notes', 'median_amount', '10th_percentile', '90th_percentile',
                'count'] AS priceless,
            CASE
                WHEN len(pieces) = 1 OR (head = 'standard_charge' AND len(pieces) = 2)
                    OR head IN ('code', 'modifiers', 'drug_unit_of_measurement',
                        'drug_type_of_measurement', 'additional_generic_notes') THEN 'plain'
                WHEN head != 'standard_charge' THEN if(head IN priceless, 'ignored', 'unknown')
                WHEN tail IN ('negotiated_dollar', 'negotiated_amount', '') THEN 'dollar'
                WHEN tail IN ('negotiated_percentage', 'percent', 'percentage') THEN 'percent'
                WHEN tail IN ('methodology', 'contracting_method') THEN 'method'
                WHEN tail = 'estimated_amount' THEN 'estimated'
                WHEN tail = 'negotiated_algorithm' OR tail IN priceless THEN 'ignored'
                ELSE 'unknown'
            END AS role
        FROM header_cells WHERE layout = 'wide'
    ),
    wide_columns AS MATERIALIZED (
        SELECT source_file, column_no, column_name, role,
            CASE WHEN role = 'plain' THEN
                lower(if(head = 'standard_charge', array_to_string(pieces, '|'), column_name))
            END AS plain_key,
            if(role IN ('plain', 'ignored', 'unknown'), NULL, pieces[2]) AS payer_name,
            if(role IN ('plain', 'ignored', 'unknown'), NULL, pieces[3]) AS plan_name
        FROM roles
    ),
    payer_groups AS (
        SELECT source_file, payer_name, plan_name,
            (row_number() OVER (PARTITION BY source_file ORDER BY min(column_no)))::int AS position,
            max(column_no) FILTER (role = 'dollar') AS dollar_column,
            max(column_no) FILTER (role = 'percent') AS percent_column,
            max(column_no) FILTER (role = 'method') AS method_column,
            max(column_no) FILTER (role = 'estimated') AS estimated_column
        FROM wide_columns WHERE payer_name IS NOT NULL
        GROUP BY source_file, payer_name, plan_name
    ),
    plain_columns AS (
        SELECT source_file, plain_key, max(column_no) AS column_no
        FROM (
            SELECT source_file, plain_key, column_no FROM wide_columns WHERE role = 'plain'
            UNION ALL
            SELECT source_file, lower(column_name), column_no
            FROM header_cells WHERE layout = 'tall'
        ) GROUP BY ALL
    ),
    named AS MATERIALIZED (
        SELECT source_file, record_no, layout, hospital_name, hospital_ein, last_updated_on,
            map_from_entries(list((plain_key, value))) AS cell
        FROM (SELECT source_file, record_no FROM records)
        JOIN layouts USING (source_file) JOIN plain_columns USING (source_file)
        LEFT JOIN cells USING (source_file, record_no, column_no)
        WHERE record_no > header_no
        GROUP BY ALL
    ),
    coded AS MATERIALIZED (
        SELECT source_file, record_no, layout, hospital_name, hospital_ein, last_updated_on, slot,
            cell['code|' || slot] AS code,
            upper(coalesce(cell['code|' || slot || '|type'], 'UNKNOWN')) AS code_type,
            cell['description'] AS description, cell['modifiers'] AS modifiers,
            cell['setting'] AS setting, cell['billing_class'] AS billing_class
        FROM (SELECT *, unnest(range(1, 10)) AS slot FROM named)
        WHERE code IS NOT NULL
    ),
    contracts AS (
        SELECT source_file, record_no, position, payer_name, plan_name,
            cells[dollar_column + 1] AS dollar, cells[percent_column + 1] AS percentage,
            {cleaned("cells[method_column + 1]")} AS method, cells[estimated_column + 1] AS estimate
        FROM records JOIN payer_groups USING (source_file)
        UNION ALL
        SELECT source_file, record_no, 1, cell['payer_name'], cell['plan_name'],
            (map_extract(cell, 'standard_charge|negotiated_dollar')
                || map_extract(cell, 'standard_charge|negotiated_amount'))[1],
            (map_extract(cell, 'standard_charge|negotiated_percentage')
                || map_extract(cell, 'standard_charge|percent'))[1],
            (map_extract(cell, 'standard_charge|methodology')
                || map_extract(cell, 'standard_charge|contracting_method'))[1],
            cell['estimated_amount']
        FROM named WHERE layout = 'tall' AND cell['payer_name'] IS NOT NULL
    ),
    rates AS MATERIALIZED (
        SELECT * FROM (
            SELECT source_file, record_no, rate_no, rate_type,
                {parse_amount("cell['standard_charge|' || rate_type]")} AS rate_dollar
            FROM (
                SELECT *, unnest(['gross', 'discounted_cash', 'min', 'max']) AS rate_type,
                    unnest([-3, -2, -1, 0]) AS rate_no
                FROM named
            )
            UNION ALL BY NAME
            SELECT source_file, record_no, 2 * position AS rate_no, 'negotiated' AS rate_type,
                {parse_amount("dollar")} AS rate_dollar, {parse_amount("percentage")} AS rate_percent,
                payer_name, plan_name, method AS contracting_method
            FROM contracts
            UNION ALL BY NAME
            SELECT source_file, record_no, 2 * position + 1 AS rate_no, 'estimated' AS rate_type,
                {parse_amount("estimate")} AS rate_dollar,
                payer_name, plan_name, method AS contracting_method
            FROM contracts
        ) WHERE rate_dollar IS NOT NULL OR rate_percent IS NOT NULL
    ),
    prices AS (
        SELECT * FROM coded JOIN rates USING (source_file, record_no)
        QUALIFY layout = 'wide' OR rate_no > 0 OR 1 = row_number() OVER (
            PARTITION BY source_file, code, code_type, description, modifiers, setting, rate_type,
                rate_dollar
            ORDER BY record_no, slot
        )
    )
"""

TIDY_SELECT_LIST = """hospital_name, hospital_ein, code, code_type, description, setting, billing_class,
    payer_name, plan_name, rate_type, rate_dollar, rate_percent, contracting_method,
    last_updated_on, source_file"""

RAW_FOLDER_LISTING = f"""
    SELECT file_name, {suffix("file_name")} AS suffix,
        coalesce(suffix IN ('csv', 'txt', 'zip') AND file_name NOT LIKE '.%', false) AS accepted,
        {ein("file_name")} AS hospital_ein
    FROM raw_files
"""

FILE_METADATA = f"WITH {FILE_TABLES} SELECT * FROM metadata"
FILE_LAYOUTS = f"WITH {FILE_TABLES} SELECT * FROM layouts"
WIDE_HEADER_COLUMNS = f"WITH {FILE_TABLES} SELECT * FROM wide_columns"
WIDE_PAYER_COLUMN_MAP = f"WITH {FILE_TABLES} SELECT * FROM payer_groups"
WIDE_FILE_PRICES = (
    f"WITH {FILE_TABLES} SELECT {TIDY_SELECT_LIST} FROM prices WHERE layout = 'wide'"
)
TALL_FILE_PRICES = (
    f"WITH {FILE_TABLES} SELECT {TIDY_SELECT_LIST} FROM prices WHERE layout = 'tall'"
)

UNKNOWN_COLUMNS_REPORT = f"""
    WITH {FILE_TABLES}
    SELECT source_file, column_no, column_name, hospital_name,
        count(value) FILTER (record_no > header_no) AS n_filled,
        arg_min(value, record_no) FILTER (record_no > header_no) AS example_value
    FROM wide_columns JOIN layouts USING (source_file) JOIN cells USING (source_file, column_no)
    WHERE role = 'unknown'
    GROUP BY ALL
"""

RECORD_RECONCILIATION = f"""
    WITH {FILE_TABLES},
    fates AS (
        SELECT source_file, layout, CASE
            WHEN record_no <= header_no THEN 1
            WHEN (source_file, record_no) NOT IN (
                SELECT (source_file, record_no) FROM cells WHERE value IS NOT NULL) THEN 2
            WHEN (source_file, record_no) NOT IN (SELECT (source_file, record_no) FROM coded) THEN 3
            WHEN (source_file, record_no) NOT IN (SELECT (source_file, record_no) FROM rates) THEN 4
            ELSE 5 END AS fate
        FROM mrf_records JOIN layouts USING (source_file) WHERE layout IN ('tall', 'wide')
    )
    SELECT source_file, layout, count(*) AS n_records,
        count(*) FILTER (fate = 1) AS n_preamble, count(*) FILTER (fate = 2) AS n_blank,
        count(*) FILTER (fate = 3) AS n_no_code, count(*) FILTER (fate = 4) AS n_no_price,
        count(*) FILTER (fate = 5) AS n_priced
    FROM fates GROUP BY ALL
"""

_SLOTS_CTE = f"""
    slots AS (
        SELECT * REPLACE (
            {cleaned("code")} AS code,
            upper(coalesce({cleaned("code_type")}, 'UNKNOWN')) AS code_type,
            {cleaned("payer_name")} AS payer_name, {cleaned("plan_name")} AS plan_name
        )
        FROM (
            SELECT *, unnest([1, 2, 3]) AS slot, unnest([code_1, code_2, code_3]) AS code,
                unnest([code_1_type, code_2_type, code_3_type]) AS code_type
            FROM tall_rows
        )
        WHERE {cleaned("code")} IS NOT NULL
    )
"""

CODE_UNPIVOT = f"WITH {_SLOTS_CTE} SELECT row_id, slot, code, code_type FROM slots"

_MONEY_CELLS = """
    gross discounted_cash min_charge max_charge negotiated_dollar negotiated_percentage
    estimated_amount
""".split()

MONEY_VALUES = f"""
    SELECT row_id, {", ".join(f"{parse_amount(cell)} AS {cell}" for cell in _MONEY_CELLS)},
        len(list_filter([{", ".join(f"t.{cell}" for cell in _MONEY_CELLS)}], lambda cell:
            {parse_amount("cell")} IS NULL
            AND upper({strip_amount_symbols("cell")}) NOT IN ('', 'N/A', 'NA', 'NULL', 'NONE', '-')
        ))::int AS n_unreadable
    FROM tall_rows t
"""

TALL_PAYER_PRICES = f"""
    WITH {_SLOTS_CTE}
    SELECT * FROM (
        SELECT row_id, slot, unnest(['negotiated', 'estimated']) AS rate_type, source_file, code,
            code_type, payer_name, plan_name,
            unnest([{parse_amount("negotiated_dollar")}, {parse_amount("estimated_amount")}]) AS rate_dollar,
            unnest([{parse_amount("negotiated_percentage")}, NULL]) AS rate_percent,
            {cleaned("methodology")} AS contracting_method
        FROM slots WHERE payer_name IS NOT NULL
    ) WHERE rate_dollar IS NOT NULL OR rate_percent IS NOT NULL
"""

HOSPITAL_WIDE_DEDUP = f"""
    WITH {_SLOTS_CTE},
    amounts AS (
        SELECT row_id, source_file, code, code_type, {cleaned("description")} AS description,
            {cleaned("modifiers")} AS modifiers, {cleaned("setting")} AS setting,
            {cleaned("billing_class")} AS billing_class,
            unnest(['gross', 'discounted_cash', 'min', 'max']) AS rate_type,
            unnest([gross, discounted_cash, min_charge, max_charge]) AS cell
        FROM slots
    )
    SELECT source_file, code, code_type, description, modifiers, setting, rate_type, rate_dollar,
        arg_min_null(billing_class, row_id) AS billing_class, min(row_id) AS first_row_id
    FROM (SELECT *, {parse_amount("cell")} AS rate_dollar FROM amounts)
    WHERE rate_dollar IS NOT NULL
    GROUP BY ALL
"""


def _allowed_amounts_sql(id_columns: str) -> str:
    """Build SQL to unpivot the statistics in ``slots``, which has feed columns and one code per row."""
    return f"""
        SELECT * FROM (
            SELECT {id_columns}, slot::int AS slot,
                unnest(['allowed_p10', 'allowed_median', 'allowed_p90']) AS rate_type,
                code, code_type, payer_name, plan_name, unnest(stats) AS rate_dollar,
                if(regexp_full_match(claims, '[0-9]{{1,9}}'), claims, NULL)::bigint AS n_claims,
                readable = list_sort(readable) AS in_order
            FROM (
                SELECT *, {strip_whitespace("allowed_count")} AS claims,
                    list_transform([percentile_10, median_amount, percentile_90],
                        lambda written: {parse_amount("written")}) AS stats,
                    list_filter(stats, lambda x: x IS NOT NULL) AS readable
                FROM slots WHERE payer_name IS NOT NULL
            )
        ) WHERE rate_dollar IS NOT NULL
    """


ALLOWED_AMOUNT_STATISTICS = f"WITH {_SLOTS_CTE} {_allowed_amounts_sql('row_id')}"

FILE_ALLOWED_AMOUNTS = f"""
    WITH {FILE_TABLES},
    statistics AS (
        SELECT source_file, record_no, pieces[2] AS payer_name, pieces[3] AS plan_name,
            arg_max_null(value, column_no) FILTER (statistic = '10th_percentile') AS percentile_10,
            arg_max_null(value, column_no) FILTER (statistic = 'median_amount') AS median_amount,
            arg_max_null(value, column_no) FILTER (statistic = '90th_percentile') AS percentile_90,
            arg_max_null(value, column_no) FILTER (statistic = 'count') AS allowed_count
        FROM (
            SELECT source_file, record_no, pieces, column_no, cells[column_no + 1] AS value,
                if(head = 'standard_charge', tail, head) AS statistic
            FROM roles JOIN records USING (source_file) WHERE role = 'ignored'
        )
        GROUP BY ALL
        UNION ALL
        SELECT source_file, record_no, cell['payer_name'], cell['plan_name'],
            cell['10th_percentile'], cell['median_amount'], cell['90th_percentile'], cell['count']
        FROM named WHERE layout = 'tall'
    ),
    slots AS (SELECT * FROM coded JOIN statistics USING (source_file, record_no))
    {_allowed_amounts_sql("hospital_name, source_file, record_no")}
"""

UNMAPPED_PAYERS = f"""
    SELECT
        (row_number() OVER (ORDER BY count(*) DESC, min((source_file, row_id))))::int AS position,
        name AS payer_name, count(*) AS n_prices
    FROM (SELECT *, {collapse_whitespace("payer_name")} AS name FROM ({TALL_PAYER_PRICES}))
    WHERE {match_payer("name")} IS NULL
    GROUP BY name
    QUALIFY position <= 40
"""

PAYER_NAME_MAPPING = f"""
    SELECT payer_name AS raw_name, {payer("payer_name")} AS canonical_name,
        {match_payer("payer_name")} IS NOT NULL AS matched, n_rows
    FROM (SELECT payer_name, count(*) AS n_rows FROM tall_rows GROUP BY ALL)
    WHERE {cleaned("payer_name")} IS NOT NULL
"""

PAYER_JOIN_KEYS = rf"""
    WITH tokens AS (
        SELECT raw_name, string_split_regex(
            lower(canonical_name)
                .replace('health plan', 'health_ø_plan').replace('of maryland', 'of_ø_maryland'),
            '{NOT_WORD}'
        ) AS words
        FROM ({PAYER_NAME_MAPPING})
    ),
    keyed AS (
        SELECT raw_name, nullif(trim(regexp_replace(array_to_string(list_filter(words, lambda word:
            NOT regexp_full_match(word, 'inc|llc|corp|company|of_ø_maryland|md|health(_ø_)?plans?')
        ), ' '), '[^a-z0-9]+', ' ', 'g')), '') AS payer_key
        FROM tokens
    )
    SELECT *, nullif(count(payer_key) OVER (PARTITION BY payer_key), 0) AS n_spellings FROM keyed
"""

TERM_MAPPING = " UNION ALL ".join(
    f"""
    SELECT '{field}' AS field_name, raw_value, {normalise_term(field, "raw_value")} AS standard_value, n_rows
    FROM (SELECT {column} AS raw_value, count(*) AS n_rows FROM tall_rows GROUP BY ALL)
    WHERE {cleaned("raw_value")} IS NOT NULL
    """
    for field, column in (
        ("setting", "setting"),
        ("billing_class", "billing_class"),
        ("contracting_method", "methodology"),
    )
)

CODE_TYPE_MAPPING = f"""
    SELECT raw_value, {code_type("raw_value")} AS code_type,
        {known_code_type("raw_value")} IS NOT NULL AS matched, count(*) AS n_cells
    FROM (SELECT unnest([code_1_type, code_2_type, code_3_type]) AS raw_value FROM tall_rows)
    WHERE {cleaned("raw_value")} IS NOT NULL
    GROUP BY raw_value
"""
