"""DuckDB equivalents of the queries that can be expressed in SQL. Document ids must be unique."""

_TEXTS = r"""
texts AS (
    SELECT doc_id, source, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           CASE WHEN body = '' THEN [] ELSE string_split(body, chr(10)) END AS lines
    FROM documents
)"""

_WORDS = """
words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
)"""


def _windows_cte(size: int) -> str:
    return f"""
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER following AS phrase FROM words
    WINDOW following AS (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {size - 1} FOLLOWING
    )
    QUALIFY count(*) OVER following = {size}
)"""


EXACT_COPY_GROUPS = rf"""
WITH {_TEXTS},
spaced AS (SELECT doc_id, regexp_replace(body, '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM texts)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM spaced WINDOW copies AS (PARTITION BY content)
"""

REPEATED_PASSAGES = rf"""
WITH {_TEXTS}, {_WORDS}, {_windows_cte(13)},
later AS (FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY phrase)),
removed AS (SELECT DISTINCT doc_id, unnest(range(place, place + 13)) AS place FROM later),
kept AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS rest
    FROM words ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
),
spaced AS (
    SELECT doc_id, regexp_extract_all(body, '[^\x20\x09-\x0D]+[\x20\x09-\x0D]*') AS units FROM texts
),
sizes AS (
    SELECT doc_id, length(unnest(units)) AS size, generate_subscripts(units, 1) AS place FROM spaced
),
lost AS (
    SELECT doc_id, sum(size)::BIGINT AS chars
    FROM sizes JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, n_words - coalesce(n, 0) AS n_removed,
       sha256(coalesce(rest, '')) AS kept_sha256, length(body) - coalesce(chars, 0) AS kept_chars
FROM texts LEFT JOIN kept USING (doc_id) LEFT JOIN lost USING (doc_id)
"""

REPEATED_LINES = rf"""
WITH {_TEXTS},
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM texts),
filled AS (
    SELECT doc_id, place,
           regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS bare
    FROM lines WHERE bare != ''
),
windows AS (
    SELECT doc_id, place, lead(place, 2) OVER onward AS last_place,
           [bare, lead(bare) OVER onward, lead(bare, 2) OVER onward] AS content
    FROM filled WINDOW onward AS (PARTITION BY doc_id ORDER BY place) QUALIFY last_place IS NOT NULL
),
later AS (FROM windows QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1),
removed AS (SELECT DISTINCT doc_id, unnest(range(place, last_place + 1)) AS place FROM later),
kept AS (
    SELECT doc_id, count(*) AS n, string_agg(line, chr(10) ORDER BY place) AS rest
    FROM lines ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(lines) AS n_lines, n_lines - coalesce(n, 0) AS n_removed_lines,
       coalesce(rest, '') AS clean_text
FROM texts LEFT JOIN kept USING (doc_id)
"""

HOST_QUALITY_VERDICTS = rf"""
WITH {_TEXTS}, {_WORDS}, {_windows_cte(5)},
twice AS (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 5)) AS place FROM twice) GROUP BY doc_id
),
measured AS (
    SELECT doc_id, source, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           [line FOR line IN lines IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS filled,
           coalesce(n, 0) AS n_repeat_words
    FROM texts LEFT JOIN covered USING (doc_id)
),
ruled AS (
    SELECT *, len(filled) - len(list_distinct(filled)) AS n_dup_lines,
           n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
           concat_ws(',', if(n_words < 10, 'too_short', NULL),
                     if(100 * n_repeat_words > 20 * n_words, 'repeated_words', NULL),
                     if(100 * n_symbols > 10 * n_words, 'symbols', NULL),
                     if(100 * n_dup_lines > 30 * len(filled), 'repeated_lines', NULL)
           ) AS failed_rules
    FROM measured
),
hosts AS (
    SELECT source, count(*) AS n, count_if(failed_rules != '') AS failures
    FROM ruled WHERE source IS NOT NULL GROUP BY source
),
prior AS (
    SELECT round(avg(failures / n), 10) AS usual, round(avg(1 / n), 10) AS by_chance,
           round(coalesce(var_samp(failures / n), 0), 10) AS observed,
           observed - by_chance * usual * (1 - usual) AS spread,
           if(spread <= 0 OR by_chance = 1, 1000,
              least(greatest(usual * (1 - usual) * (1 - by_chance) / spread - 1, 2), 1000)
           ) AS strength
    FROM hosts
),
verdicts AS (
    SELECT source, (failures + usual * strength) / (n + strength) AS rate,
           rate > 0.5 AND rate - 2 * sqrt(rate * (1 - rate) / (n + strength + 1)) > usual AS blocked
    FROM hosts, prior
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT (base_failed OR coalesce(blocked, false)) AS kept, source, rate AS host_failure_rate,
       coalesce(blocked, false) AS host_blocked, failed_rules
FROM ruled LEFT JOIN verdicts USING (source)
"""
