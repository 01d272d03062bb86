"""DuckDB reference queries for the final streaming tables, used in tests to verify Spark's output."""

from chargebook.functions.duckdb_sql import (
    parse_amount,
    cleaned,
    collapse_whitespace,
    parse_date,
    match_payer,
    same,
)
from chargebook.parsing.duckdb_sql import HOSPITAL_WIDE_DEDUP

STREAM_HOSPITAL_WIDE_DEDUP = f"""
    SELECT * EXCLUDE (billing_class, first_row_id) FROM ({HOSPITAL_WIDE_DEDUP})
"""

STREAM_HOSPITAL_TOTALS = f"""
    SELECT hospital_name, make_timestamp(epoch_us(received_at))::date AS received_day,
        count(*) AS n_rows,
        count(*) FILTER (
            coalesce({cleaned("code_1")}, {cleaned("code_2")}, {cleaned("code_3")}) IS NULL
        ) AS n_no_code,
        count({cleaned("payer_name")}) FILTER (price IS NOT NULL) AS n_priced,
        count({cleaned("payer_name")}) FILTER (recognised IS NULL) AS n_unmapped
    FROM (
        SELECT *, {match_payer("payer_name")} AS recognised, coalesce(
            {parse_amount("negotiated_dollar")}, {parse_amount("negotiated_percentage")},
            {parse_amount("estimated_amount")}
        ) AS price
        FROM tall_rows
    )
    GROUP BY 1, 2
"""

STREAM_CURRENT_RATES = f"""
    SELECT * EXCLUDE received_at
    FROM (
        SELECT hospital_name, {cleaned("code_1")} AS code, {cleaned("description")} AS description,
            {cleaned("modifiers")} AS modifiers, {cleaned("setting")} AS setting,
            {cleaned("payer_name")} AS payer_name, {cleaned("plan_name")} AS plan_name,
            {parse_amount("negotiated_dollar")} AS rate_dollar,
            {parse_date("last_updated_on")} AS updated_date, row_id, received_at
        FROM tall_rows
    )
    WHERE code IS NOT NULL AND payer_name IS NOT NULL AND rate_dollar IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY hospital_name, code, description, modifiers, setting, payer_name, plan_name
        ORDER BY updated_date DESC NULLS LAST, received_at DESC, row_id DESC
    )
"""

STREAM_DISCOVERY_HEALTH = f"""
    SELECT make_timestamp(epoch_us(fetched_at))::date AS fetched_day,
        CASE WHEN status = 200 THEN if({cleaned("body")} IS NULL, 'empty', 'answered')
            ELSE coalesce('http-' || status, 'error') END AS outcome,
        count(DISTINCT response_id) AS n_responses, count(DISTINCT domain) AS n_domains,
        max(fetched_at) AS last_fetched_at
    FROM pointer_responses GROUP BY 1, 2
"""

STREAM_PRICE_ALERTS = f"""
    SELECT n.*, stored_gross, new_gross / stored_gross AS ratio
    FROM (
        SELECT row_id, hospital_name, {cleaned("code_1")} AS code,
            {collapse_whitespace("description")} AS description, {parse_amount("gross")} AS new_gross
        FROM tall_rows
    ) n JOIN (
        SELECT hospital_name, code, {collapse_whitespace("description")} AS description,
            max(rate_dollar) AS stored_gross
        FROM charges WHERE rate_type = 'gross' AND rate_dollar > 0 GROUP BY 1, 2, 3
    ) o ON {same("hospital_name, code, description", "n", "o")}
    WHERE ratio > 1.15 OR ratio < 0.85
"""
