"""DuckDB reference queries for the quality checks, used by the tests to verify Spark's results."""

from chargebook.functions.duckdb_sql import ITEM, PROCEDURE
from chargebook.parsing.duckdb_sql import FILE_TABLES

GRAIN_VIOLATIONS = f"""
    SELECT {ITEM}, payer_name, plan_name, rate_type, count(*) AS n_rows,
        count(DISTINCT [rate_dollar, rate_percent]) AS n_prices,
        min(rate_dollar) AS low_dollar, max(rate_dollar) AS high_dollar
    FROM charges GROUP BY ALL HAVING n_rows >= 2
"""

PUBLISHED_RANGE_CHECK = f"""
    SELECT {ITEM}, published_min, published_max,
        min(rate_dollar) AS negotiated_low, max(rate_dollar) AS negotiated_high,
        count(*) FILTER (rate_dollar < published_min) AS n_below,
        count(*) FILTER (rate_dollar > published_max) AS n_above
    FROM (
        SELECT *, min(rate_dollar) FILTER (rate_type = 'min') OVER item AS published_min,
            max(rate_dollar) FILTER (rate_type = 'max') OVER item AS published_max
        FROM charges WINDOW item AS (PARTITION BY {ITEM})
    )
    WHERE rate_type = 'negotiated' GROUP BY ALL HAVING n_below + n_above > 0
"""

PRICE_OUTLIERS = f"""
    SELECT hospital_name, source_file, code, code_type, description, payer_name, plan_name,
        rate_type, rate_dollar, n_peers, peer_median, rate_dollar / peer_median AS ratio
    FROM charges JOIN (
        SELECT code, code_type, rate_type, count(*) AS n_peers, median(rate_dollar) AS peer_median
        FROM charges WHERE {PROCEDURE} AND rate_dollar > 0 GROUP BY ALL
    ) USING (code, code_type, rate_type)
    WHERE n_peers >= 10 AND (ratio > 10 OR ratio < 0.1)
"""

LAYOUT_EQUIVALENCE = f"""
    WITH {FILE_TABLES},
    found AS (
        SELECT hospital_name, string_agg(DISTINCT layout ORDER BY layout) AS found_in
        FROM prices
        GROUP BY hospital_name, code, code_type, nullif(payer_name, ''), nullif(plan_name, ''),
            rate_type, rate_dollar, rate_percent
    )
    SELECT hospital_name, count(*) FILTER (found_in = 'tall,wide') AS n_both,
        count(*) FILTER (found_in = 'wide') AS n_wide_only,
        count(*) FILTER (found_in = 'tall') AS n_tall_only,
        bool_and(found_in = 'tall,wide') AS layouts_agree
    FROM found GROUP BY ALL
    HAVING bool_or(found_in LIKE 'tall%') AND bool_or(found_in LIKE '%wide')
"""

TEMPLATE_READINESS = f"""
    WITH {FILE_TABLES},
    ends AS (
        SELECT source_file, flatten(list([lower(pieces[1]), lower(pieces[-1])])) AS ends
        FROM header_cells GROUP BY ALL
    )
    SELECT source_file, hospital_ein IS NOT NULL AS has_ein,
        source_file ILIKE '%standardcharges%' AS has_standard_name,
        stated_name IS NOT NULL AND stated.last_updated_on IS NOT NULL AS has_metadata,
        coalesce(regexp_matches(version, '^[vV]?3([.]|$)'), false) AS is_version_3,
        coalesce(layout != 'unknown', false) AS has_layout,
        coalesce(list_has_all(ends.ends,
            ['median_amount', '10th_percentile', '90th_percentile', 'count']), false)
            AS has_statistics,
        has_ein AND has_standard_name AND has_metadata AND is_version_3 AND has_layout
            AND has_statistics AS is_ready
    FROM layouts LEFT JOIN stated USING (source_file) LEFT JOIN ends USING (source_file)
"""
