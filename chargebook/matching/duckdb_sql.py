"""Brute-force DuckDB reference implementations of the matching queries, used by the tests."""

from chargebook.functions.duckdb_sql import (
    cleaned,
    code_type,
    collapse_whitespace,
    ein,
    last_url_segment,
)
from chargebook.provenance.duckdb_sql import NAMED_ROWS

# The transitive closure of ``links``, including each node paired with itself.
_REACHABILITY_CTE = """
    reach(node, other) AS (
        SELECT node, node FROM nodes
        UNION SELECT reach.node, links.b FROM reach JOIN links ON reach.other = links.a
    )
"""

HOSPITAL_IDENTITY_GROUPS = f"""
    WITH RECURSIVE nodes AS MATERIALIZED (
        SELECT row_no AS node, lower({collapse_whitespace("hospital_name")}) AS name,
            {ein(last_url_segment("mrf_url"))} AS hospital_ein
        FROM {NAMED_ROWS}
    ),
    links AS MATERIALIZED (
        SELECT x.node AS a, y.node AS b FROM nodes x JOIN nodes y USING (name)
        UNION ALL SELECT x.node, y.node FROM nodes x JOIN nodes y USING (hospital_ein)
    ),
    {_REACHABILITY_CTE}
    SELECT node AS row_no, hospital_ein, min(other) AS group_id, count(*) AS group_size
    FROM nodes JOIN reach USING (node) GROUP BY ALL
"""

PAYER_SPELLING_CLUSTERS = f"""
    WITH RECURSIVE nodes AS MATERIALIZED (
        SELECT lower({collapse_whitespace("payer_name")}) AS node, count(*) AS n_rows
        FROM charges WHERE node IS NOT NULL GROUP BY ALL
    ),
    links AS MATERIALIZED (
        SELECT x.node AS a, y.node AS b
        FROM nodes x JOIN nodes y ON len(y.node) BETWEEN len(x.node) - 1 AND len(x.node) + 1
        WHERE len(a) >= 6 AND len(b) >= 6 AND list_bool_or(list_transform(
            range(greatest(len(a), len(b))),
            lambda i: left(a, i) = left(b, i)
                AND a[i + 1 + (len(a) >= len(b))::int:] = b[i + 1 + (len(b) >= len(a))::int:]
        ))
    ),
    {_REACHABILITY_CTE}
    SELECT own.node AS spelling, own.n_rows,
        first(other ORDER BY member.n_rows DESC, other) AS proposed_spelling,
        count(*) AS cluster_size
    FROM nodes own JOIN reach USING (node) JOIN nodes member ON member.node = other
    GROUP BY ALL
"""

CODE_CROSSWALK_GROUPS = f"""
    WITH RECURSIVE listed AS MATERIALIZED (
        SELECT row_id, [{code_type("kind")}, {cleaned("code")}] AS node
        FROM (
            SELECT row_id, unnest([code_1, code_2, code_3]) AS code,
                unnest([code_1_type, code_2_type, code_3_type]) AS kind
            FROM tall_rows
        )
        WHERE node[2] IS NOT NULL
            AND node[1] IN ('CPT', 'HCPCS', 'MS-DRG', 'APR-DRG', 'APC', 'EAPG', 'ICD10', 'NDC')
    ),
    nodes AS (SELECT DISTINCT node FROM listed),
    links AS MATERIALIZED (
        SELECT DISTINCT x.node AS a, y.node AS b FROM listed x JOIN listed y USING (row_id)
    ),
    {_REACHABILITY_CTE}
    SELECT node[2] AS code, node[1] AS code_type,
        (SELECT count(*) - 1 FROM links WHERE a = node) AS n_links,
        min(other)[2] AS group_code, min(other)[1] AS group_code_type, count(*) AS group_size
    FROM reach GROUP BY node
"""

SIMILAR_PRICE_LISTS = """
    WITH entries AS (
        SELECT *, count(*) OVER (PARTITION BY hospital_name, source_file) AS size
        FROM (
            SELECT DISTINCT hospital_name, source_file, code, code_type, rate_dollar
            FROM charges WHERE rate_type = 'gross' AND rate_dollar IS NOT NULL
        )
    )
    SELECT a.hospital_name AS hospital_a, a.source_file AS file_a,
        b.hospital_name AS hospital_b, b.source_file AS file_b,
        count(*) AS n_shared, count(*) / (max(a.size) + max(b.size) - count(*)) AS similarity
    FROM entries a JOIN entries b USING (code, code_type, rate_dollar)
    WHERE a.hospital_name < b.hospital_name
    GROUP BY ALL HAVING similarity >= 0.8
"""
