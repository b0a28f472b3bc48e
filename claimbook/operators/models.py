"""Models for data review: active flag scoring, use imputation and mining region clustering."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimbook.functions.scalars import digest
from claimbook.operators.cleaning import has_surface
from claimbook.operators.registry import get_process_records
from claimbook.operators.skew import skew_join
from claimbook.schemas import FEATURE_KEY

# Size of the hashed feature vector for a process.
FEATURE_HASH_BUCKETS = 4_096

# Bucket width for year features.
YEARS_PER_BAND = 4

# L2 regularization strength, measured in examples; its effect shrinks as the training set grows.
PRIOR_WEIGHT = 5

# Region centroids have converged once an update would reduce the cost by less than this fraction.
CONVERGENCE_TOLERANCE = 0.002

Centres = list[tuple[float, float]]


def held_out() -> Column:
    """Flag a deterministic, hash-based 25% of processes as held out from all model training."""
    return digest(F.col("process_id")) < "4"


def build_activity_examples(registry: DataFrame, events: DataFrame) -> DataFrame:
    """Build the ``is_inactive`` label and ``features`` for each process, without target leakage."""
    event_stats = (
        events.select("event_id", "process_id", "event_type_id", "event_ts")
        .distinct()
        .groupBy("process_id")
        .agg(
            F.count("*").alias("event_count"),
            F.max("event_ts").alias("last_event_ts"),
            F.collect_set(F.pmod("event_type_id", F.lit(FEATURE_HASH_BUCKETS))).alias(
                "event_types"
            ),
        )
    )
    feature_exprs = {
        "phase": "phase_id",
        "region": "regional_office_id",
        "office": "filing_office_id",
        "filed": f"year(filed_at) div {YEARS_PER_BAND}",
        "last event": f"year(last_event_ts) div {YEARS_PER_BAND}",
        "events": "floor(log2(event_count))",
    }
    tokens = ", ".join(
        f"concat_ws(' ', '{name}', {expr})" for name, expr in feature_exprs.items()
    )
    event_tokens = "coalesce(transform(event_types, kind -> 'had ' || kind), array())"
    examples = (
        get_process_records(registry)
        .join(event_stats, "process_id", "left")
        .selectExpr(
            "process_id",
            "NOT is_live AS is_inactive",
            f"array({tokens}) || {event_tokens} AS traits",
        )
        .withColumn("held_out", held_out())
    )
    hashing_tf = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=FEATURE_HASH_BUCKETS
    )
    return hashing_tf.setBinary(True).transform(examples).drop("traits")


def train_activity_model(examples: DataFrame, path: str) -> bool:
    """Fit a logistic regression and save it to a new ``path``; return False if no training data."""
    label = F.col("is_inactive").cast("double").alias("label")
    train_df = examples.filter("NOT held_out").select("features", label)
    train_count = train_df.count()
    if train_count:
        estimator = LogisticRegression(
            family="binomial",
            regParam=PRIOR_WEIGHT / train_count,
            standardization=False,
            maxIter=25,
        )
        estimator.fit(train_df).save(path)
    return train_count > 0


def score_activity(examples: DataFrame, path: str | None) -> DataFrame:
    """Predict the probability of inactivity with the model at ``path``, or 0.5 without a model."""
    score = F.lit(0.5)
    if path is not None:
        examples = LogisticRegressionModel.load(path).transform(examples)
        score = vector_to_array("probability")[1]
    return examples.select(
        "process_id", "is_inactive", "held_out", score.alias("score")
    )


def activity_quality(scores: DataFrame) -> DataFrame:
    """Return one row with the number of held-out processes and their ROC AUC."""
    test_df = scores.filter("held_out").selectExpr(
        "score", "double(is_inactive) AS label"
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(test_df)
    has_both_classes = F.min("label") < F.max("label")
    return test_df.agg(
        F.count("*").alias("held_out"),
        F.when(has_both_classes, auc).alias("area_under_roc"),
    )


def predict_uses(links: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the known and predicted use for each process and mineral.

    The prediction is the mineral's most frequent use in the process's phase, falling back to the
    mode for the mineral and then the global mode. The model is a few frequency tables, so it needs
    only one aggregation over the data and scales to any number of minerals and uses.
    """
    pairs = (
        links.dropna(subset=["process_id", "substance_id"])
        .groupBy("process_id", "substance_id")
        .agg(F.min("use_id").alias("known_use_id"))
        .withColumn("held_out", held_out())
    )
    enriched = skew_join(
        pairs,
        get_process_records(registry).select("process_id", "phase_id"),
        ["process_id"],
    )
    use_counts = (
        enriched.filter("known_use_id IS NOT NULL AND NOT held_out")
        .groupBy("substance_id", "phase_id", "known_use_id")
        .count()
    )

    def get_most_frequent_use(output_col: str, *group_cols: str) -> DataFrame:
        counts = use_counts.groupBy(*group_cols, "known_use_id").agg(
            F.sum("count").alias("votes")
        )
        mode = F.min(F.struct(-F.col("votes"), "known_use_id")).getField("known_use_id")
        return counts.groupBy(*group_cols).agg(mode.alias(output_col))

    groupings = {
        "in_phase": ["substance_id", "phase_id"],
        "of_mineral": ["substance_id"],
    }
    for output_col, group_cols in groupings.items():
        enriched = skew_join(
            enriched, get_most_frequent_use(output_col, *group_cols), group_cols
        )
    prediction = F.coalesce(
        "in_phase", "of_mineral", get_most_frequent_use("of_all").scalar()
    )
    return enriched.select(*pairs.columns, prediction.alias("predicted_use_id"))


def impute_uses(links: DataFrame, predictions: DataFrame) -> DataFrame:
    """Impute and flag missing uses, preferring a known use for the same process and mineral."""
    return skew_join(links, predictions, ["process_id", "substance_id"]).selectExpr(
        "process_id",
        "substance_id",
        "coalesce(use_id, known_use_id, predicted_use_id) AS use_id",
        "use_id IS NULL AND coalesce(known_use_id, predicted_use_id) IS NOT NULL AS use_is_imputed",
    )


def use_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the number of held-out pairs with a known use and their accuracy."""
    return predictions.filter("held_out AND known_use_id IS NOT NULL").selectExpr(
        "count(*) AS held_out",
        "avg(int(known_use_id <=> predicted_use_id)) AS accuracy",
    )


def feature_points(cleaned: DataFrame) -> DataFrame:
    """Return the bounding box centre (``x``, ``y``) of each feature with a surface."""
    centre_exprs = (f"(min_{axis} + max_{axis}) / 2 AS {axis}" for axis in "xy")
    return cleaned.filter(has_surface()).selectExpr(*FEATURE_KEY, *centre_exprs)


def region_centres(points: DataFrame, num_clusters: int, seed: int = 1) -> Centres:
    """Fit up to ``num_clusters`` k-means centroids to materialized points, until convergence."""
    if points.isEmpty():
        return []
    centroids = [(0.0, 0.0)]
    if num_clusters > 1:
        vectors = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(
            points
        )
        model = KMeans(k=num_clusters, seed=seed, maxIter=10).fit(
            vectors.select("features")
        )
        centroids = [tuple(centroid.tolist()) for centroid in model.clusterCenters()]
    while True:
        regions = (
            assign_regions(points, centroids)
            .groupBy("region_id")
            .agg(
                F.avg("x").alias("x"),
                F.avg("y").alias("y"),
                F.expr("sum(pow(x - centre_x, 2) + pow(y - centre_y, 2))").alias(
                    "cost"
                ),
                F.expr("count(*) * (var_pop(x) + var_pop(y))").alias("cost_at_mean"),
            )
            .collect()
        )
        cost = sum(region.cost for region in regions)
        new_centroids = sorted((region.x, region.y) for region in regions)
        cost_reduction = cost - sum(region.cost_at_mean for region in regions)
        if (
            not cost_reduction > CONVERGENCE_TOLERANCE * cost
            or new_centroids == centroids
        ):
            return centroids
        centroids = new_centroids


def assign_regions(points: DataFrame, centroids: Centres) -> DataFrame:
    """Add the ``region_id``, ``centre_x`` and ``centre_y`` of each point's nearest centroid."""
    candidates = ", ".join(
        f"named_struct('gap', hypot(x - {x!r}D, y - {y!r}D),"
        f" 'region_id', {region_id}, 'centre_x', {x!r}D, 'centre_y', {y!r}D)"
        for region_id, (x, y) in enumerate(centroids or [(0.0, 0.0)])
    )
    nearest = points.withColumn("nearest", F.expr(f"array_min(array({candidates}))"))
    return nearest.select(*points.columns, "nearest.*").drop("gap")
