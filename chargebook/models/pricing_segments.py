"""Pricing styles: hospitals clustered by how deeply they discount for cash payers and insurers."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, col, count, hypot, lit, struct

from chargebook.analysis.selections import filter_positive_prices
from chargebook.functions.keys import ITEM_ID, item_id
from chargebook.operators.joins import null_safe_join
from chargebook.operators.quantiles import median, summarise
from chargebook.session import checkpoint_with_metrics

# The rate type behind each coordinate of a hospital.
RATIOS = {"cash_ratio": "discounted_cash", "negotiated_ratio": "negotiated"}

_MAX_ITERATIONS = 200


def compute_discount_ratios(prices: DataFrame) -> DataFrame:
    """Each hospital's median cash and negotiated price as a share of the item's gross charge."""
    gross = (
        filter_positive_prices(prices, "gross")
        .groupBy(*item_id())
        .agg(F.max("rate_dollar").alias("gross"))
    )
    discounted = filter_positive_prices(prices, *RATIOS.values()).select(
        "hospital_name", *item_id(), "rate_type", "rate_dollar"
    )
    shares = null_safe_join(discounted, gross, ITEM_ID).selectExpr(
        "hospital_name",
        *(
            f"if(rate_type = '{rate_type}', rate_dollar / gross, NULL) AS {name}"
            for name, rate_type in RATIOS.items()
        ),
    )
    medians = {name: median(name) for name in RATIOS}
    return summarise(shares, ["hospital_name"], sized_by=discounted, **medians).dropna()


def assign_segments(ratios: DataFrame, k: int = 4, starts: int = 3) -> DataFrame:
    """``ratios`` with their k-means ``segment`` and its centre, from the best of several starts.

    Segments are numbered from the deepest cash discount up, so that runs can be compared.
    """
    points, totals = checkpoint_with_metrics(ratios, count=count("*"))
    centres = (
        _fit_best_centroids(points, k, starts) if totals["count"] else [(0.0, 0.0)]
    )
    x, y = map(col, RATIOS)
    distances = [
        struct(
            hypot(x - cash, y - negotiated).alias("distance"),
            lit(segment).alias("segment"),
            lit(cash).alias("centre_cash"),
            lit(negotiated).alias("centre_negotiated"),
        )
        for segment, (cash, negotiated) in enumerate(sorted(centres))
    ]
    nearest = points.withColumn("nearest", array_min(array(*distances)))
    return nearest.select(*ratios.columns, "nearest.*").drop("distance")


def _fit_best_centroids(
    points: DataFrame, k: int, starts: int
) -> list[tuple[float, float]]:
    features = points.select(array_to_vector(array(*RATIOS)).alias("features"))

    def fit(seed: int) -> KMeansModel:
        return KMeans(k=k, seed=seed, maxIter=_MAX_ITERATIONS).fit(features)

    # One point per hospital cannot fill a cluster, so the starts run side by side.
    with ThreadPoolExecutor(starts) as pool:
        models = pool.map(
            inheritable_thread_target(points.sparkSession)(fit), range(starts)
        )
        best = min(models, key=lambda model: model.summary.trainingCost)
    return [tuple(centre.tolist()) for centre in best.clusterCenters()]
