"""Purchase propensity: how likely a passenger is to buy any seat on a segment.

Gradient-boosted trees (Spark ML) fitted on the training examples only, scoring
the held-out ones. Of the candidate features (free seats per type in the
segment's own seat maps, offered types, prices, party size, positions) those
that differ most between buyers and others among the training examples are used.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import UnivariateFeatureSelector, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatloom import jobs
from flatloom.models.features import EXAMPLE_KEY, free_seats, labelled_examples


def numeric_features(df: DataFrame, codes: list[str]) -> tuple[DataFrame, list[str]]:
    offered = F.transform(F.col("offers"), lambda o: o.code)
    free = {c: free_seats(c) for c in codes}
    cols = {}
    for c in codes:
        cols[f"free_{c}"] = F.log1p(free[c].cast("double"))
        cols[f"offered_{c}"] = F.array_contains(offered, c).cast("double")
    free_offered = sum((F.when(F.array_contains(offered, c), free[c]).otherwise(0) for c in codes), F.lit(0))
    cols["free_offered"] = F.log1p(free_offered.cast("double"))
    cols["any_free_offered"] = (free_offered > 0).cast("double")
    cols["n_offers"] = F.col("n_offers").cast("double")
    cols["n_passengers"] = F.log1p(F.col("n_passengers").cast("double"))
    cols["single_passenger"] = (F.col("n_passengers") == 1).cast("double")
    cols["passenger_position"] = F.log1p(F.coalesce(F.col("passenger_position"), F.lit(0)).cast("double"))
    cols["n_ptcs"] = F.col("n_ptcs").cast("double")
    cols["segment_position"] = F.col("seg_idx").cast("double")
    cols["min_price"] = F.log1p(F.coalesce(F.array_min(F.transform(F.col("offers"), lambda o: o.price)), F.lit(0.0)))
    return df.withColumns(cols), list(cols)


def fit_and_score(examples: DataFrame, codes: list[str], n_features: int = 8) -> DataFrame:
    """Fits on ``split = train`` and returns held-out rows with ``score`` in [0, 1].

    The choice of features is part of the fit, so no held-out label has a say in it.
    """
    data, candidates = numeric_features(examples, codes)
    data = data.withColumn("label", F.col("bought_pricing_id").isNotNull().cast("double"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=candidates, outputCol="candidates"),
        UnivariateFeatureSelector(featuresCol="candidates", outputCol="features", labelCol="label", selectionMode="numTopFeatures")
        .setFeatureType("continuous").setLabelType("categorical").setSelectionThreshold(n_features),
        GBTClassifier(maxIter=40, maxDepth=2, stepSize=0.1, seed=7),
    ])
    fitted = model.fit(data.filter(F.col("split") == "train"))
    scored = fitted.transform(data.filter(F.col("split") == "test"))
    return scored.select(*EXAMPLE_KEY, vector_to_array("probability")[1].alias("score"))


def purchase_propensity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    codes = jobs.seat_codes(spark, tables_dir)
    examples = labelled_examples(jobs.chosen_messages(spark, tables_dir), jobs.selections(spark, tables_dir), codes)
    return fit_and_score(examples, codes)
