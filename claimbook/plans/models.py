"""Prediction and clustering queries, each of which also writes the data needed to evaluate it."""

from pyspark.sql import DataFrame, SparkSession

from claimbook.operators import cleaning, models
from claimbook.sources.tables import TableFolder
from claimbook.storage.folders import checkpoint
from claimbook.storage.store import Store


def inactive_claim_model(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Score each process for inactivity, so that suspect flags can be reviewed before a purge.

    The release metadata records the model path; ``activity_quality`` contains the holdout metrics.
    """
    tables = TableFolder(spark, folder)
    draft = Store.at(spark, output, "models").draft()
    examples = checkpoint(
        models.build_activity_examples(
            tables["process_registry"], tables["process_events"]
        )
    )
    model_path = draft.new_folder("activity_model")
    saved_model_path = (
        model_path if models.train_activity_model(examples, model_path) else None
    )
    scores = draft.replace(
        "activity_scores", models.score_activity(examples, saved_model_path)
    )
    draft.replace("activity_quality", models.activity_quality(scores))
    draft.publish(activity_model=saved_model_path)
    return scores


def substance_use_imputation(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Predict the use of each claimed mineral; write the imputed links and the holdout accuracy."""
    tables = TableFolder(spark, folder)
    draft = Store.at(spark, output, "models").draft()
    substance_links = tables["process_substances"]
    predictions = checkpoint(
        models.predict_uses(substance_links, tables["process_registry"])
    )
    draft.replace("filled_substances", models.impute_uses(substance_links, predictions))
    draft.replace("use_accuracy", models.use_accuracy(predictions))
    draft.publish()
    return predictions


def mining_region_clusters(
    spark: SparkSession, folder: str, output: str | None = None, num_clusters: int = 8
) -> DataFrame:
    """Cluster the cleaned features into regions by location, and write the cluster centres."""
    points = checkpoint(
        models.feature_points(cleaning.clean(TableFolder(spark, folder)))
    )
    assignments = models.assign_regions(
        points, models.region_centres(points, num_clusters)
    )
    centres = assignments.groupBy("region_id", "centre_x", "centre_y").count()
    Store.at(spark, output, "models").replace("region_centres", centres)
    return assignments
