"""Synthetic documents and pure-Python helpers for checking results."""

import random
import re

from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = "doc_id long, text string, source string"

# Names that collide with the operators' internal columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    "key",
    "row",
    "size",
    "count",
    "digest",
    "words",
    "host",
    "draw",
    "odd.name",
)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, n_words: int, words_per_line: int = 12) -> str:
    """Generate random words, so that texts with different seeds share no multi-word shingles."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("abcdefghéñ", k=rng.randint(3, 9))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[i : i + words_per_line])
        for i in range(0, n_words, words_per_line)
    )


def documents(spark, rows):
    """Build a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    return spark.createDataFrame([(*row, "web")[:3] for row in rows], DOCUMENT_SCHEMA)


def with_clashing_columns(docs):
    return docs.select("*", *(lit("mine").alias(name) for name in CLASHING_COLUMNS))


def collect_by_id(df) -> dict:
    rows = df.collect()
    rows_by_id = {row["doc_id"]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


# Null, empty, blank and very long texts, plus non-ASCII whitespace and letters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "\n\nIt's  <|endoftext|> ÉTÉ été ΟΔΟΣ İ  x  y\x1cz\x00 🙂 漢字 12345 ''ll ",
    "x" * 20_000,
    generate_text("long", 30_000),
]

# The texts above, plus a duplicate row, two texts sharing an id, null ids and boundary ids.
EDGE_CASE_ROWS = [
    *((doc_id, text, "web") for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
    (20, generate_text("repeated", 40), "books"),
    (20, generate_text("repeated", 40), "books"),
    (21, generate_text("one", 40), None),
    (21, generate_text("other", 40), None),
    (None, generate_text("repeated", 40), "books"),
    (None, generate_text("nameless", 40), "web"),
    (None, None, None),
    (-(2**63), generate_text("first", 40), "web"),
    (2**63 - 2, generate_text("first", 40), "web"),
]
