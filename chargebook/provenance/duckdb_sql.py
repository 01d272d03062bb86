"""DuckDB reference SQL for the provenance queries, used by the tests to validate Spark results."""

from chargebook.functions.duckdb_sql import (
    NOT_WORD,
    SPACE,
    cleaned,
    collapse_whitespace,
    ein,
    included,
    last_segment,
    strip_whitespace,
    url_format,
    last_url_segment,
)

NAMED_ROWS = f"""(
    SELECT row_no, coalesce(COLUMNS(* EXCLUDE row_no), '') FROM source_registry
    WHERE {cleaned("hospital_name")} IS NOT NULL
)"""


def _strip_markup_sql(chars: str, text: str) -> str:
    return f"regexp_replace({text}, '^({SPACE}|[{chars}])+|({SPACE}|[{chars}])+$', '', 'g')"


def _classify_key_sql(key: str) -> str:
    key = f"regexp_replace(lower({_strip_markup_sql('*_#`', key)}), '({SPACE}|_)+', '-', 'g')"
    return f"""CASE
        WHEN regexp_full_match({key}, 'mrf|(mrf|mfr)-url|machine-readable-file(-url)?') THEN 'U'
        WHEN regexp_full_match({key}, 'location|((location|hospital)-)?name') THEN 'N'
        WHEN regexp_full_match({key}, 'source(-page(-url)?)?') THEN 'P'
    END"""


def _resolve_url_sql(link: str) -> str:
    """Build SQL to resolve absolute links and relative links with at most one leading dot segment."""
    origin = "regexp_extract(base_url, '^[a-z]+://[^/]*')"
    base_path = "regexp_extract(base_url, '^[a-z]+://[^/]*(.*/)', 1)"
    return f"""CASE
        WHEN base_url IS NULL OR regexp_matches({link}, '^[a-zA-Z]+:') THEN {link}
        WHEN {link} = '' THEN base_url
        WHEN {link} LIKE '//%' THEN split_part(base_url, '//', 1) || {link}
        WHEN {link} LIKE '/%' THEN {origin} || {link}
        WHEN {link} LIKE '../%'
            THEN {origin} || regexp_replace({base_path}, '[^/]+/$', '') || {link}[4:]
        ELSE {origin} || {base_path} || regexp_replace({link}, '^[.]/', '')
    END"""


# Each response line is encoded as one letter, and a regex finds the blocks in the resulting string.
POINTER_TABLES = rf"""
    texts AS MATERIALIZED (
        SELECT DISTINCT response_id, domain, fetched_at, base_url,
            ltrim({strip_whitespace("body")}, chr(65279)) AS text
        FROM pointer_responses WHERE status = 200
    ),
    lines AS (
        SELECT response_id, line_no, regexp_replace(
            {strip_whitespace(f"ltrim({strip_whitespace('raw')}, '-*•')")}, '^[0-9]+[.)]{SPACE}*', ''
        ) AS line
        FROM (
            SELECT response_id, unnest(all_lines) AS raw,
                generate_subscripts(all_lines, 1) AS line_no
            FROM (SELECT *, string_split_regex(text, '\r\n|\r|\n') AS all_lines FROM texts)
        )
        WHERE NOT starts_with({strip_whitespace("raw")}, '#')
    ),
    events AS (
        SELECT response_id, line_no,
            CASE WHEN line = '' THEN 'E' WHEN NOT contains(line, ':') THEN 'N'
                ELSE {_classify_key_sql("split_part(line, ':', 1)")} END AS kind,
            if(contains(line, ':'), {_strip_markup_sql("*_", "line[strpos(line, ':') + 1:]")},
                {_strip_markup_sql("*_#`", "line")}) AS value
        FROM lines
    ),
    spelled AS (
        SELECT response_id, list(value ORDER BY line_no) AS line_values,
            regexp_extract_all(string_agg(kind, '' ORDER BY line_no), '[ENP]*UP*') AS words
        FROM events WHERE kind = 'E' OR (kind IS NOT NULL AND value != '')
        GROUP BY response_id
    ),
    blocks AS (
        SELECT *, (sum(len(word)) OVER (PARTITION BY response_id ORDER BY position))::int
            - len(word) AS start
        FROM (
            SELECT response_id, line_values, unnest(words) AS word,
                generate_subscripts(words, 1)::int AS position
            FROM spelled
        )
    ),
    block_locations AS (
        SELECT response_id, position, line_values[start + nullif(strpos(word, 'N'), 0)] AS name,
            {_resolve_url_sql("line_values[start + strpos(word, 'U')]")} AS mrf_url,
            line_values[start + nullif(len(rtrim(word, 'ENU')), 0)] AS source_page_url
        FROM blocks JOIN texts USING (response_id)
    ),
    entries AS (
        SELECT response_id, base_url, unnest(elements) AS entry,
            generate_subscripts(elements, 1) AS entry_no
        FROM (
            SELECT response_id, base_url, CASE WHEN json_valid(text) THEN
                if(json_type(text) = 'ARRAY', json_extract(text, '$[*]'), [text::json])
            END AS elements
            FROM texts
        )
    ),
    fields AS (
        SELECT response_id, base_url, entry_no, {_classify_key_sql("key")} AS kind, value
        FROM (
            SELECT *, unnest(json_keys(entry)) AS key,
                unnest(json_extract_string(entry, '$.*')) AS value
            FROM entries WHERE json_type(entry) = 'OBJECT'
        )
    ),
    json_locations AS (
        SELECT response_id,
            (row_number() OVER (PARTITION BY response_id ORDER BY entry_no))::int AS position,
            name, {_resolve_url_sql("url")} AS mrf_url, {_resolve_url_sql("page")} AS source_page_url
        FROM (
            SELECT response_id, base_url, entry_no, max(value) FILTER (kind = 'N') AS name,
                max(value) FILTER (kind = 'U') AS url, max(value) FILTER (kind = 'P') AS page
            FROM fields GROUP BY ALL
        )
        WHERE url != ''
    ),
    link_locations AS (
        SELECT response_id, generate_subscripts(links, 1)::int AS position, unnest(links) AS mrf_url
        FROM (
            SELECT response_id, list_filter(
                regexp_extract_all(text, '(?i)https?://[^\t-\r\x{{85}}\p{{Z}}''"<>)\]]+'),
                lambda link: regexp_matches(lower(link),
                    '{NOT_WORD}hpt({NOT_WORD}|$)|standard[-_]?charges|price[-_]?transparency')
            ) AS links
            FROM texts
        )
    ),
    locations AS MATERIALIZED (
        SELECT response_id, position, domain, fetched_at, form, name, mrf_url, source_page_url
        FROM (
            SELECT *, 'json' AS form FROM json_locations
            UNION ALL BY NAME SELECT *, 'blocks' AS form FROM block_locations
            UNION ALL BY NAME SELECT *, 'links' AS form FROM link_locations
        ) JOIN texts USING (response_id)
        QUALIFY 1 = rank() OVER (PARTITION BY response_id ORDER BY form != 'json', form)
    ),
    sites AS MATERIALIZED (
        SELECT row_no, system, domain, response_id, CASE
                WHEN response_id IS NULL THEN 'discovery-not-run'
                WHEN r.status IS NULL THEN concat('discovery-error: ', error)
                WHEN r.status != 200 THEN 'discovery-http-' || r.status
                WHEN n IS NULL THEN 'discovery-no-mrf-url'
                ELSE 'discovered'
            END AS status, coalesce(n, 0) AS n_locations
        FROM (
            SELECT row_no, {strip_whitespace("if(system != '', system, domain)")} AS system,
                {cleaned("domain")} AS domain
            FROM health_systems
        )
        LEFT JOIN (
            SELECT DISTINCT ON (domain) * FROM pointer_responses
            ORDER BY domain, fetched_at DESC, response_id DESC
        ) r USING (domain)
        LEFT JOIN (
            SELECT response_id, count(*) AS n FROM locations GROUP BY ALL
        ) USING (response_id)
        WHERE domain IS NOT NULL
    ),
    known AS (
        SELECT DISTINCT ON (mrf_url) * FROM {NAMED_ROWS} ORDER BY mrf_url, row_no DESC
    )
"""

POINTER_BLOCK_LOCATIONS = f"WITH {POINTER_TABLES} SELECT * FROM block_locations"
POINTER_JSON_LOCATIONS = f"WITH {POINTER_TABLES} SELECT * FROM json_locations"
POINTER_LOCATIONS = f"WITH {POINTER_TABLES} SELECT * EXCLUDE fetched_at FROM locations"
DISCOVERY_STATUS = f"WITH {POINTER_TABLES} SELECT * FROM sites"

POINTER_URL_HISTORY = f"""
    WITH {POINTER_TABLES}
    SELECT domain, mrf_url, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
        count(DISTINCT response_id) AS n_responses, min(recency) = 1 AS is_current
    FROM (
        SELECT *, rank() OVER (PARTITION BY domain ORDER BY fetched_at DESC, response_id DESC)
            AS recency
        FROM locations
    )
    GROUP BY domain, mrf_url
"""

DROPPED_SOURCES = f"""
    WITH {POINTER_TABLES}
    SELECT row_no, hospital_name, domain, mrf_url, include, notes, CASE
        WHEN {cleaned("hospital_name")} IS NULL THEN 'no_name'
        WHEN row_no NOT IN (SELECT row_no FROM known) THEN 'superseded'
        WHEN mrf_url IN (SELECT mrf_url FROM locations SEMI JOIN sites USING (response_id))
            OR domain IN (SELECT domain FROM sites WHERE n_locations = 0) THEN NULL
        WHEN domain IN (SELECT domain FROM sites) THEN 'url_gone'
        ELSE 'domain_unlisted'
    END AS reason
    FROM (SELECT row_no, coalesce(COLUMNS(* EXCLUDE row_no), '') FROM source_registry)
    WHERE reason IS NOT NULL
"""

MOVED_SOURCES = f"""
    WITH {POINTER_TABLES},
    gone AS (
        SELECT * EXCLUDE reason, lower({collapse_whitespace("hospital_name")}) AS folded,
            {ein(last_url_segment("mrf_url"))} AS tax_number
        FROM ({DROPPED_SOURCES}) WHERE reason = 'url_gone'
    ),
    found AS (
        SELECT domain, mrf_url AS new_url, lower({collapse_whitespace("name")}) AS folded,
            {ein(last_url_segment("mrf_url"))} AS tax_number
        FROM locations SEMI JOIN sites USING (response_id) ANTI JOIN known USING (mrf_url)
    ),
    names AS (SELECT domain, lower({collapse_whitespace("hospital_name")}) AS folded FROM {NAMED_ROWS}),
    unclaimed AS (FROM found ANTI JOIN names USING (domain, folded)),
    heirs AS (
        FROM gone ANTI JOIN found USING (domain, folded)
        QUALIFY count(DISTINCT folded) OVER (PARTITION BY domain, tax_number) = 1
    ),
    candidates AS (
        SELECT gone.*, new_url, 'name' AS matched_by FROM gone JOIN found USING (domain, folded)
        UNION ALL
        SELECT heirs.*, new_url, 'ein' FROM heirs JOIN unclaimed USING (domain, tax_number)
    )
    SELECT row_no, hospital_name, domain, include, notes, mrf_url, min(new_url) AS new_url,
        matched_by
    FROM candidates GROUP BY ALL HAVING count(DISTINCT new_url) = 1
"""

FETCH_WORKLIST = f"""
    SELECT row_no, hospital_name, mrf_url, CASE
        WHEN NOT {included()} THEN 'excluded'
        WHEN {cleaned("mrf_url")} IS NULL THEN 'no_url'
        WHEN status = 'ok' AND {cleaned("local_path")} IS NOT NULL
            AND {last_segment("local_path")} IN (SELECT file_name FROM raw_files) THEN 'done'
        ELSE 'todo'
    END AS action
    FROM {NAMED_ROWS}
"""

FETCH_STATUS = f"""
    SELECT grouping(system) = 1 AS is_total, system, count(*) AS n_rows,
        count(*) FILTER ({included()}) AS n_included, count(*) FILTER (status = 'ok') AS n_ok,
        count(*) FILTER ({included()} AND status != 'ok') AS n_pending,
        coalesce(sum(try_cast(bytes AS bigint)) FILTER (
            status = 'ok' AND regexp_full_match(bytes, '[0-9]{{1,15}}')
        ), 0)::bigint AS ok_bytes
    FROM {NAMED_ROWS} GROUP BY ROLLUP (system)
"""

FILE_INVENTORY = f"""
    SELECT file_name, octet_length(content) AS size_bytes, sha256(content) AS sha256, CASE
            WHEN starts_with(head, '504B0304') THEN 'zip'
            WHEN regexp_matches(head, '^(EFBBBF)?(20|0[9A-D])*[57]B') THEN 'json'
            WHEN regexp_matches(head, '^(..)*(2C|7C)') THEN 'csv'
            ELSE 'unknown'
        END AS sniffed_format,
        {url_format("mrf_url")} AS url_format, count(*) OVER (PARTITION BY content) AS n_copies
    FROM (SELECT *, hex(content)[:8192] AS head FROM raw_files)
"""

PROVENANCE_AUDIT = f"""
    SELECT row_no, file_name, recorded_sha256, sha256(content) AS actual_sha256, CASE
        WHEN row_no IS NULL THEN 'unclaimed'
        WHEN content IS NULL THEN 'missing'
        WHEN recorded_sha256 IS NULL THEN 'unrecorded'
        ELSE if(recorded_sha256 = sha256(content), 'verified', 'changed')
    END AS finding
    FROM (
        SELECT row_no, {last_segment("local_path")} AS file_name,
            lower({cleaned("sha256")}) AS recorded_sha256
        FROM {NAMED_ROWS} WHERE status = 'ok' AND {cleaned("local_path")} IS NOT NULL
    ) FULL JOIN raw_files USING (file_name)
"""

SYSTEM_COVERAGE = f"""
    WITH wanted AS (
        SELECT system, if({strip_whitespace("mrf_url")} = '', NULL, mrf_url) AS url,
            if({strip_whitespace("local_path")} = '', NULL, {last_segment("local_path")}) AS source_file
        FROM {NAMED_ROWS} WHERE {included()}
    ),
    loaded AS (
        SELECT system, count(DISTINCT source_file) AS files, count(*) AS prices
        FROM (SELECT DISTINCT system, source_file FROM wanted) JOIN charges USING (source_file)
        GROUP BY ALL
    )
    SELECT system, count(DISTINCT url) AS n_urls, count(DISTINCT source_file) AS n_files,
        coalesce(max(files), 0) AS n_loaded, coalesce(max(prices), 0) AS n_prices
    FROM wanted LEFT JOIN loaded USING (system) GROUP BY system
"""
