"""DuckDB reference SQL for the analysis queries, used by tests to validate Spark's results."""

from chargebook.functions.duckdb_sql import (
    ITEM,
    PAYER_RATE,
    PROCEDURE,
    parse_date,
    same,
)

CHARGES_TOTALS = """
    SELECT code_type, rate_type, count(*) AS n_rows, count(DISTINCT hospital_name) AS n_hospitals,
        count(DISTINCT source_file) AS n_files, count(DISTINCT (code, code_type)) AS n_codes,
        count(DISTINCT payer_name) AS n_payers
    FROM charges GROUP BY CUBE (code_type, rate_type)
"""

PAYER_MEDIANS = """
    SELECT code, code_type, hospital_name, payer_name, median(rate_dollar) AS med, count(*) AS n,
        count(rate_dollar) AS n_dollar
    FROM charges WHERE rate_type = 'negotiated' GROUP BY ALL
"""

CONTRACT_METHOD_MIX = """
    SELECT payer_name, contracting_method, count(*) AS n_prices,
        count(DISTINCT hospital_name) AS n_hospitals,
        count(rate_percent) FILTER (rate_dollar IS NULL) AS n_percent_only,
        median(rate_percent) AS median_percent,
        count(*) / sum(count(*)) OVER (PARTITION BY payer_name) AS method_share
    FROM charges WHERE rate_type = 'negotiated' AND payer_name IS NOT NULL
    GROUP BY payer_name, contracting_method
"""

ITEMS_PER_CODE = """
    SELECT hospital_name, source_file, code, code_type,
        count(DISTINCT [description]) AS n_descriptions,
        min(rate_dollar) AS low_gross, max(rate_dollar) AS high_gross,
        first(description ORDER BY rate_dollar DESC, description NULLS LAST) AS dearest_description
    FROM charges WHERE rate_type = 'gross' AND rate_dollar IS NOT NULL
    GROUP BY ALL HAVING n_descriptions >= 2
"""

SHARED_EINS = """
    SELECT hospital_ein, list(DISTINCT hospital_name ORDER BY hospital_name) AS hospital_names,
        count(DISTINCT hospital_name) AS n_hospitals, count(DISTINCT source_file) AS n_files,
        count(*) AS n_rows
    FROM charges WHERE hospital_ein IS NOT NULL GROUP BY ALL HAVING n_hospitals >= 2
"""

PAYER_PRICE_DISPERSION = f"""
    SELECT {ITEM}, count(DISTINCT payer_name) AS n_payers, min(rate_dollar) AS low_dollar,
        median(rate_dollar) AS median_dollar, max(rate_dollar) AS high_dollar,
        max(rate_dollar) / min(rate_dollar) AS spread,
        first(payer_name ORDER BY rate_dollar, payer_name) AS low_payer,
        first(payer_name ORDER BY rate_dollar DESC, payer_name) AS high_payer
    FROM charges WHERE {PAYER_RATE} GROUP BY ALL HAVING n_payers >= 2
"""

ALL_PAYER_UNIFORMITY = f"""
    SELECT hospital_name, count(spread) AS n_items,
        count(*) FILTER (low_dollar = high_dollar) AS n_uniform,
        avg((low_dollar = high_dollar)::int) AS uniform_share, median(spread) AS median_spread,
        has_all_payer_rate
    FROM (
        SELECT hospital_name, count(*) FILTER (payer_name = 'All Payers') > 0 AS has_all_payer_rate
        FROM charges GROUP BY ALL
    ) LEFT JOIN ({PAYER_PRICE_DISPERSION}) USING (hospital_name)
    GROUP BY ALL
"""

PAYER_PRICE_INDEX = f"""
    SELECT hospital_name, payer_name, count(*) AS n_prices, count(DISTINCT [{ITEM}]) AS n_items,
        median(ratio) AS price_index
    FROM (
        SELECT *, rate_dollar / median(rate_dollar) OVER item AS ratio
        FROM charges WHERE {PAYER_RATE}
        WINDOW item AS (PARTITION BY {ITEM})
        QUALIFY count(DISTINCT payer_name) OVER item >= 2
    )
    GROUP BY hospital_name, payer_name
"""

CASH_VERSUS_NEGOTIATED = f"""
    SELECT hospital_name, count(*) AS n_compared,
        count(*) FILTER (cash < rate_dollar) AS n_cash_lower,
        count(*) FILTER (cash = rate_dollar) AS n_equal,
        count(*) FILTER (cash > rate_dollar) AS n_cash_higher,
        median(cash / rate_dollar) AS median_ratio
    FROM (
        SELECT *, min(rate_dollar) FILTER (rate_type = 'discounted_cash')
            OVER (PARTITION BY {ITEM}) AS cash
        FROM charges WHERE rate_dollar > 0
    )
    WHERE rate_type = 'negotiated' AND cash IS NOT NULL GROUP BY ALL
"""

EFFECTIVE_PAYER_PRICES = f"""
    WITH with_gross AS (
        SELECT *, median(rate_dollar) FILTER (rate_type = 'gross' AND rate_dollar > 0)
            OVER (PARTITION BY {ITEM}) AS gross
        FROM charges
    ),
    bases AS (
        SELECT {ITEM}, payer_name, plan_name,
            median(rate_dollar) FILTER (rate_type = 'negotiated' AND rate_dollar > 0) AS negotiated,
            median(rate_dollar) FILTER (rate_type = 'estimated' AND rate_dollar > 0) AS estimated,
            median(rate_percent) FILTER (rate_type = 'negotiated' AND rate_percent > 0)
                / 100 * max(gross) AS of_gross
        FROM with_gross WHERE rate_type IN ('negotiated', 'estimated') AND payer_name IS NOT NULL
        GROUP BY ALL
    )
    SELECT {ITEM}, payer_name, plan_name,
        CASE WHEN negotiated > 0 THEN 'negotiated' WHEN estimated > 0 THEN 'estimated'
            WHEN of_gross > 0 THEN 'percent_of_gross' ELSE 'none' END AS basis,
        coalesce(negotiated, estimated, of_gross) AS effective_dollar
    FROM bases
"""

PRICE_VARIANCE_SPLIT = f"""
    WITH means AS (
        SELECT code, code_type, hospital_name, ln(rate_dollar) AS x,
            avg(x) OVER (PARTITION BY code, code_type) AS overall,
            avg(x) OVER (PARTITION BY code, code_type, hospital_name) AS hospital,
            avg(x) OVER (PARTITION BY {ITEM}) AS item
        FROM charges WHERE rate_type = 'negotiated' AND rate_dollar > 0
    ),
    sums AS (
        SELECT code, code_type, count(*) AS n_rows, count(DISTINCT hospital_name) AS n_hospitals,
            sum((hospital - overall) ** 2) AS a, sum((item - hospital) ** 2) AS b,
            sum((x - item) ** 2) AS c
        FROM means GROUP BY ALL HAVING n_hospitals >= 2
    )
    SELECT code, code_type, n_rows, n_hospitals, if(a < 1e-6, 0, a) AS ss_hospital,
        if(b < 1e-6, 0, b) AS ss_item, if(c < 1e-6, 0, c) AS ss_payer
    FROM sums
"""

_HOSPITAL_PRICES = """(
    SELECT code, code_type, rate_type, hospital_name, median(rate_dollar) AS price
    FROM charges WHERE rate_dollar > 0 GROUP BY ALL
)"""

CODE_PRICE_BENCHMARKS = f"""
    SELECT code, code_type, rate_type, count(*) AS n_hospitals, quantile_cont(price, 0.1) AS p10,
        quantile_cont(price, 0.25) AS p25, quantile_cont(price, 0.5) AS p50,
        quantile_cont(price, 0.75) AS p75, quantile_cont(price, 0.9) AS p90
    FROM {_HOSPITAL_PRICES} GROUP BY ALL
"""

HOSPITAL_PRICE_INDEX = f"""
    SELECT hospital_name, rate_type, count(*) AS n_codes, geomean(ratio) AS price_index
    FROM (
        SELECT *, price / median(price) OVER market AS ratio
        FROM {_HOSPITAL_PRICES}
        WHERE {PROCEDURE} AND rate_type IN ('gross', 'discounted_cash', 'negotiated')
        WINDOW market AS (PARTITION BY code, code_type, rate_type)
        QUALIFY count(*) OVER market >= 3
    )
    GROUP BY hospital_name, rate_type
"""

CHEAPEST_HOSPITALS = f"""
    SELECT code, code_type, payer_name,
        (row_number() OVER (market ORDER BY price, hospital_name))::int AS position,
        hospital_name, price, count(*) OVER market AS n_hospitals
    FROM (
        SELECT code, code_type, payer_name, hospital_name,
            list(rate_dollar ORDER BY rate_dollar)[(count(*) + 1) // 2] AS price
        FROM charges WHERE {PAYER_RATE} AND {PROCEDURE}
        GROUP BY code, code_type, payer_name, hospital_name
    )
    WINDOW market AS (PARTITION BY code, code_type, payer_name)
    QUALIFY position <= 5
"""

FILE_FRESHNESS = f"""
    SELECT *, (DATE '2026-09-30' - updated_date)::int AS age_days, age_days > 365 AS is_stale,
        1 = row_number() OVER (
            PARTITION BY hospital_name ORDER BY updated_date DESC NULLS LAST, source_file DESC
        ) AS is_latest
    FROM (
        SELECT hospital_name, source_file, max({parse_date("last_updated_on")}) AS updated_date
        FROM (SELECT DISTINCT hospital_name, source_file, last_updated_on FROM charges) GROUP BY ALL
    )
"""

LATEST_EDITION_PRICES = f"""
    SELECT * FROM charges
    SEMI JOIN (SELECT * FROM ({FILE_FRESHNESS}) WHERE is_latest) USING (hospital_name, source_file)
"""

EDITION_PRICE_CHANGES = f"""
    WITH pairs AS (
        SELECT hospital_name, source_file AS new_file, lag(source_file) OVER (
            PARTITION BY hospital_name ORDER BY updated_date, source_file) AS old_file
        FROM ({FILE_FRESHNESS}) WHERE updated_date IS NOT NULL
        QUALIFY old_file IS NOT NULL
    ),
    amounts AS (
        SELECT hospital_name, source_file, rate_type, max(rate_dollar) AS amount,
            [code, code_type, description, setting, billing_class, payer_name, plan_name] AS price
        FROM charges WHERE rate_dollar > 0 GROUP BY ALL
    ),
    sides AS (SELECT * FROM pairs JOIN amounts USING (hospital_name))
    SELECT coalesce(o.hospital_name, n.hospital_name) AS hospital_name,
        coalesce(o.old_file, n.old_file) AS old_file, coalesce(o.new_file, n.new_file) AS new_file,
        coalesce(o.rate_type, n.rate_type) AS rate_type,
        count(*) - count(o.amount) AS n_added, count(*) - count(n.amount) AS n_removed,
        count(*) FILTER (n.amount > o.amount) AS n_raised,
        count(*) FILTER (n.amount < o.amount) AS n_lowered,
        count(*) FILTER (n.amount = o.amount) AS n_unchanged,
        median(n.amount / o.amount) AS median_ratio
    FROM (SELECT * FROM sides WHERE source_file = old_file) o
    FULL JOIN (SELECT * FROM sides WHERE source_file = new_file) n
        ON {same("hospital_name, new_file, rate_type, price", "o", "n")}
    GROUP BY 1, 2, 3, 4
"""
