"""Export a sample of the prices that is small enough to share."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from chargebook.errors import JobError
from chargebook.functions.payers import PAYER_RULES, PayerRule
from chargebook.operators.joins import MaterialisedFrame
from chargebook.parsing.normalise import normalise
from chargebook.parsing.sampling import sample_prices_per_hospital
from chargebook.parsing.unpivot import map_columns
from chargebook.plans.progress import log
from chargebook.schema import TIDY_COLUMNS
from chargebook.session import checkpoint_with_metrics
from chargebook.sources.price_files import PriceFiles
from chargebook.storage.csv_sheets import VersionedCsv

ROWS_PER_HOSPITAL = 2000


def export_sample(
    files: PriceFiles,
    sample_csv: VersionedCsv,
    rows_per_hospital: int = ROWS_PER_HOSPITAL,
    rules: Sequence[PayerRule] = PAYER_RULES,
    maps: MaterialisedFrame | None = None,
) -> DataFrame:
    """Save each hospital's first normalised prices as CSV, and return them with their position.

    Pass ``maps`` to reuse precomputed column maps for these files.
    """
    if rows_per_hospital < 1:
        raise JobError("A sample needs at least one row per hospital.")
    sample_df = normalise(
        sample_prices_per_hospital(
            files, maps or map_columns(files), rows_per_hospital
        ),
        rules,
    )
    sample_df, metrics = checkpoint_with_metrics(sample_df, rows=count("*"))
    folder = sample_csv.save(
        sample_df.orderBy("hospital_name", "position").select(*TIDY_COLUMNS)
    )
    log.info("Wrote a sample of %s prices to %s.", f"{metrics['rows']:,}", folder)
    return sample_df
