"""Reconcile the registry with the download folder to track pending and completed downloads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    lower,
    struct,
    transform,
    when,
    zeroifnull,
)

from chargebook.functions.dates import utc_text
from chargebook.functions.files import stem, suffix, url_file_name, url_format
from chargebook.functions.money import parse_whole_number
from chargebook.functions.text import clean, contains_ignoring_case, is_filled
from chargebook.operators.joins import null_safe_join, materialise_lookup
from chargebook.provenance.registry import is_included, filter_named_rows, noted_file
from chargebook.schema import REGISTRY_COLUMNS
from chargebook.session import checkpoint
from chargebook.sources.raw_files import (
    repartition_listing,
    compute_digests_with_members,
    compute_file_digests,
)

DEFAULT_RAW_FOLDER = "data/raw"

_LISTING_COLUMNS = ("file_name", "folder", "size_bytes")


def with_action(
    registry: DataFrame, raw_files: DataFrame, force: bool = False
) -> DataFrame:
    """Return the named rows with an ``action``: ``excluded``, ``no_url``, ``done`` or ``todo``.

    A row is done only if its status is ok and its file still exists. With ``force``, no row is
    treated as done.
    """
    existing_files = raw_files.selectExpr(
        "file_name AS noted_file", "true AS is_present"
    )
    rows = filter_named_rows(registry).withColumn("noted_file", noted_file())
    is_done = expr("status = 'ok' AND is_present") & lit(not force)
    action = (
        when(~is_included(), "excluded")
        .when(~is_filled("mrf_url"), "no_url")
        .when(is_done, "done")
        .otherwise("todo")
    )
    joined = rows.join(existing_files, "noted_file", "left")
    return joined.select("row_no", *REGISTRY_COLUMNS, action.alias("action"))


def flag_pending_downloads(
    registry: DataFrame,
    raw_files: DataFrame,
    force: bool = False,
    only: str | None = None,
) -> DataFrame:
    """Flag named rows as ``wanted`` if they are pending and their name contains ``only``, if set."""
    is_pending = col("action") == "todo"
    if only:
        is_pending &= contains_ignoring_case("hospital_name", only)
    return (
        with_action(registry, raw_files, force)
        .withColumn("wanted", is_pending)
        .drop("action")
    )


def get_latest_downloads(raw_files: DataFrame) -> DataFrame:
    """Return ``fetched_at`` and ``file_name`` for the latest download of each ``mrf_url``."""
    latest = F.max(struct("fetched_at", "file_name")).alias("file")
    return raw_files.groupBy("mrf_url").agg(latest).select("mrf_url", "file.*")


def with_landed_files(rows: DataFrame, raw_files: DataFrame) -> DataFrame:
    """Add a ``file`` struct with the latest download of each URL that has a ``wanted`` row.

    Files stored in a table are hashed here, so the table is scanned only once. Files in a folder
    are only listed, so that ``record_downloads`` can read them in batches.
    """
    if "mrf_url" not in raw_files.columns:
        raw_files = with_urls_by_name(raw_files, rows)
    pending_urls = rows.where("wanted").select("mrf_url").distinct()
    latest_downloads = materialise_lookup(
        get_latest_downloads(raw_files).join(pending_urls, "mrf_url")
    )
    files = raw_files.join(latest_downloads, "file_name", "left_semi")
    is_table = "content" in files.columns
    files = (
        compute_digests_with_members(files)
        if is_table
        else files.select(*_LISTING_COLUMNS)
    )
    return _with_file(rows, files.join(latest_downloads, "file_name"))


def _with_file(rows: DataFrame, files: DataFrame) -> DataFrame:
    return null_safe_join(
        rows, files.select("mrf_url", struct("*").alias("file")), ["mrf_url"], "left"
    )


def record_downloads(
    rows: DataFrame, raw_folder: str = DEFAULT_RAW_FOLDER
) -> DataFrame:
    """Record the path, size, checksum and detected format for each row that has a ``file``."""
    files = rows.where("file IS NOT NULL").select("file.*")
    if "sha256" not in files.columns:
        n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        digests = compute_digests_with_members(
            repartition_listing(
                files.select(*_LISTING_COLUMNS).distinct(), n_partitions
            )
        )
        download_metadata = files.select(
            "file_name", "mrf_url", "fetched_at"
        ).distinct()
        rows = _with_file(
            rows.drop("file"), digests.join(download_metadata, "file_name")
        )

    file = col("file")
    is_known_format = file["sniffed_format"] != "unknown"
    archive_note = concat(lit("zip contains "), _format_quoted_list(file["members"]))
    updates = {
        "file_format": when(is_known_format, file["sniffed_format"]),
        "local_path": concat(lit(f"{raw_folder.rstrip('/')}/"), file["file_name"]),
        "bytes": file["size_bytes"].cast("string"),
        "sha256": file["sha256"],
        "fetched_at": utc_text(file["fetched_at"]),
        "status": when(is_known_format, "ok").when(~is_known_format, "ok-but-unknown"),
        "notes": concat(expr("if(notes = '', '', notes || '; ')"), archive_note),
    }
    updated = rows.withColumns(
        {name: coalesce(value, name) for name, value in updates.items()}
    )
    return updated.drop("file")


def record_failures(rows: DataFrame, attempts: DataFrame) -> DataFrame:
    """Set ``status`` to the ``failure`` reason for rows whose URL failed to download."""
    joined = null_safe_join(
        rows, attempts.select("mrf_url", "failure"), ["mrf_url"], "left"
    )
    return joined.withColumn("status", coalesce("failure", "status")).drop("failure")


def _format_quoted_list(names: Column) -> Column:
    """Like ``['a.csv', "children's.csv"]``: double quotes enclose a name with an apostrophe."""

    def quote_name(name: Column) -> Column:
        quote_char = when(name.contains("'"), '"').otherwise("'")
        return concat(quote_char, name, quote_char)

    return concat(lit("["), array_join(transform(names, quote_name), ", "), lit("]"))


def with_urls_by_name(raw_files: DataFrame, registry: DataFrame) -> DataFrame:
    """Add ``mrf_url`` to a folder listing by matching file names to registry URLs or local paths.

    Extensions are ignored, because a download is often saved with the extension of its actual
    format. Incomplete downloads, named ``*.part``, get no URL.
    """
    stems = explode(array(stem(url_file_name("mrf_url")), stem(noted_file()))).alias(
        "stem"
    )
    urls = (
        filter_named_rows(registry)
        .where(is_filled("mrf_url"))
        .select("mrf_url", stems)
        .distinct()
    )
    urls_by_stem = urls.groupBy("stem").agg(
        # A stem shared by several URLs is ambiguous and cannot identify the file's source.
        expr("if(count(*) = 1, max(mrf_url), NULL) AS mrf_url")
    )
    completed_stem = when(~suffix("file_name").eqNullSafe("part"), stem("file_name"))
    files_with_stem = raw_files.withColumn("stem", completed_stem)
    return files_with_stem.join(materialise_lookup(urls_by_stem), "stem", "left").drop(
        "stem"
    )


def build_inventory(raw_files: DataFrame) -> DataFrame:
    """Return each file's size, checksum, detected and URL formats, and count of identical copies."""
    digests = checkpoint(compute_file_digests(raw_files))
    copy_counts = digests.groupBy("sha256").agg(count("*").alias("n_copies"))
    url_formats = raw_files.select(
        "file_name", url_format("mrf_url").alias("url_format")
    )
    return null_safe_join(
        digests.join(url_formats, "file_name"), copy_counts, ["sha256"]
    )


def audit_downloads(registry: DataFrame, raw_files: DataFrame) -> DataFrame:
    """Verify recorded downloads against actual file checksums and report orphaned files."""
    recorded = (
        filter_named_rows(registry)
        .where((col("status") == "ok") & is_filled("local_path"))
        .select(
            "row_no",
            noted_file().alias("file_name"),
            lower(clean("sha256")).alias("recorded_sha256"),
        )
    )
    actual = checkpoint(
        compute_file_digests(raw_files).selectExpr(
            "file_name", "sha256 AS actual_sha256"
        )
    )
    # Use two one-sided joins, because skewed keys cannot be split in a full outer join.
    orphaned = actual.join(
        recorded.select("file_name").distinct(), "file_name", "left_anti"
    )
    joined = recorded.join(actual, "file_name", "left")
    return joined.unionByName(orphaned, allowMissingColumns=True).selectExpr(
        "row_no",
        "file_name",
        "recorded_sha256",
        "actual_sha256",
        """CASE
            WHEN row_no IS NULL THEN 'unclaimed'
            WHEN actual_sha256 IS NULL THEN 'missing'
            WHEN recorded_sha256 IS NULL THEN 'unrecorded'
            WHEN recorded_sha256 != actual_sha256 THEN 'changed'
            ELSE 'verified'
        END AS finding""",
    )


def summarise_progress(registry: DataFrame) -> DataFrame:
    """Summarise included, completed and pending downloads, per health system and in total."""
    is_ok = col("status") == "ok"
    measures = {
        "n_rows": count("*"),
        "n_included": count_if(is_included()),
        "n_ok": count_if(is_ok),
        "n_pending": count_if(is_included() & ~is_ok),
        "ok_bytes": zeroifnull(
            F.sum(when(is_ok, parse_whole_number(col("bytes"), max_digits=15)))
        ),
    }
    by_system = (
        filter_named_rows(registry)
        .groupBy("system")
        .agg(*(m.alias(n) for n, m in measures.items()))
    )
    total = by_system.agg(*(zeroifnull(F.sum(name)).alias(name) for name in measures))
    summary = by_system.unionByName(total, allowMissingColumns=True)
    return summary.selectExpr("system IS NULL AS is_total", "*")


def summarise_coverage(registry: DataFrame, prices: DataFrame) -> DataFrame:
    """Count the included files and prices loaded into the tidy table, per health system."""
    included = filter_named_rows(registry).where(is_included())
    url = when(is_filled("mrf_url"), col("mrf_url"))
    url_counts = included.groupBy("system").agg(count_distinct(url).alias("n_urls"))
    recorded_files = included.select(
        "system", noted_file().alias("source_file")
    ).distinct()
    file_counts = (
        null_safe_join(
            recorded_files,
            prices.groupBy("source_file").count(),
            ["source_file"],
            "left",
        )
        .groupBy("system")
        .agg(
            count("source_file").alias("n_files"),
            count("count").alias("n_loaded"),
            zeroifnull(F.sum("count")).alias("n_prices"),
        )
    )
    return url_counts.join(file_counts, "system")
