"""Tests that the models generalize to held-out data and that it does not leak into training."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel

from claimbook.plans import models
from claimbook.storage.store import Store
from tests.support import plain, shapes
from tests.support.tables import (
    assert_same_rows,
    read_rows,
    collect_tuples,
    write_tables,
)


def is_held_out(process_id):
    return process_id is not None and plain.sha256(process_id.encode())[0] in "0123"


def test_inactive_processes_score_higher(spark, samples, tmp_path):
    registry = read_rows(samples / "sf0.01", "process_registry")
    rows = collect_tuples(
        models.inactive_claim_model(spark, samples / "sf0.01", tmp_path)
    )
    active_ids = plain.get_active_process_ids(registry)
    assert_same_rows(
        [row[:3] for row in rows],
        [(p, p not in active_ids, is_held_out(p)) for p in plain.records(registry)],
    )
    assert all(0 <= row[3] <= 1 for row in rows)
    inactive_scores, active_scores = (
        np.array([r[3] for r in rows if r[1:3] == (label, True)])
        for label in (True, False)
    )
    auc = (np.sign(inactive_scores[:, None] - active_scores).mean() + 1) / 2
    assert auc >= 0.75
    release = Store(spark, tmp_path).current()
    assert collect_tuples(release["activity_quality"]) == [
        (len(inactive_scores) + len(active_scores), pytest.approx(auc, abs=0.01))
    ]
    assert LogisticRegressionModel.load(release.notes["activity_model"]).numClasses == 2


def test_use_imputation_meets_min_accuracy_and_preserves_known_values(
    spark, samples, tmp_path
):
    links = read_rows(samples / "sf0.01", "process_substances")
    rows = collect_tuples(
        models.substance_use_imputation(spark, samples / "sf0.01", tmp_path)
    )
    assert_same_rows(
        [row[:4] for row in rows],
        [
            (
                *key,
                min({link["use_id"] for link in group} - {None}, default=None),
                is_held_out(key[0]),
            )
            for key, group in plain.group_by(
                links, lambda r: (r["process_id"], r["substance_id"])
            ).items()
            if None not in key
        ],
    )
    assert {row[4] for row in rows} <= {row[2] for row in rows if not row[3]} - {None}
    is_correct = [
        label == predicted
        for *_, label, held_out, predicted in rows
        if held_out and label is not None
    ]
    assert np.mean(is_correct) >= 0.6
    release = Store(spark, tmp_path).current()
    assert collect_tuples(release["use_accuracy"]) == [
        (len(is_correct), pytest.approx(np.mean(is_correct)))
    ]
    imputed_df = release["filled_substances"]
    unchanged_rows = [
        r
        for r in links
        if r["use_id"] is not None or None in (r["process_id"], r["substance_id"])
    ]
    assert_same_rows(
        imputed_df.filter("NOT use_is_imputed").drop("use_is_imputed"),
        [r.values() for r in unchanged_rows],
    )
    assert imputed_df.filter("use_is_imputed AND use_id IS NOT NULL").count() == len(
        links
    ) - len(unchanged_rows)


def test_held_out_labels_do_not_affect_predictions(spark, awkward, tmp_path):
    def relabel_held_out(table, **overrides):
        return [
            r | overrides if is_held_out(r["process_id"]) else r
            for r in read_rows(awkward, table)
        ]

    modified_folder = write_tables(
        tmp_path,
        process_registry=relabel_held_out("process_registry", active_flag="N"),
        process_substances=relabel_held_out("process_substances", use_id=77),
        process_events=read_rows(awkward, "process_events"),
    )
    for plan, label_col in [
        (models.inactive_claim_model, "is_inactive"),
        (models.substance_use_imputation, "known_use_id"),
    ]:
        before_df = plan(spark, awkward)
        after_df = plan(spark, modified_folder)
        assert (
            not before_df.select("process_id", label_col)
            .exceptAll(after_df.select("process_id", label_col))
            .isEmpty()
        )
        assert_same_rows(
            after_df.drop(label_col), collect_tuples(before_df.drop(label_col))
        )


@pytest.mark.parametrize("flag", ["S", "N"])
def test_inactive_claim_model_handles_single_class_input(spark, tmp_path, flag):
    registry = [
        {"fid": n, "process_id": str(n), "active_flag": flag, "request_type_id": 1}
        for n in range(9)
    ]
    rows = collect_tuples(
        models.inactive_claim_model(
            spark, write_tables(tmp_path, process_registry=registry)
        )
    )
    assert [round(row[3]) for row in rows] == [flag == "N"] * 9


def test_region_centroids_converge(spark, jts, folder, tmp_path):
    rows = collect_tuples(models.mining_region_clusters(spark, folder, tmp_path))
    boxes = [(*f["key"], *f["bounds"]) for f in plain.mapped(folder, jts)]
    assert_same_rows(
        [row[:4] for row in rows],
        [(n, f, (a + c) / 2, (b + d) / 2) for n, f, a, b, c, d in boxes],
    )
    stored_centroids = collect_tuples(
        Store(spark, tmp_path).current()["region_centres"]
    )
    assert {row[4:] for row in rows} == {row[:3] for row in stored_centroids}
    assert len({row[0] for row in stored_centroids} & set(range(8))) == len(
        stored_centroids
    )
    points = np.array([complex(*row[2:4]) for row in rows])
    assigned_centroids = np.array([complex(*row[5:]) for row in rows])
    assert abs(points - assigned_centroids) == pytest.approx(
        abs(points[:, None] - np.unique(assigned_centroids)).min(axis=1)
    )
    cost = (abs(points - assigned_centroids) ** 2).sum()
    assert (
        sum(
            points[assigned_centroids == c].var() * (assigned_centroids == c).sum()
            for c in np.unique(assigned_centroids)
        )
        >= 0.99 * cost
    )
    assert cost <= points.var() * len(points) / 4


def test_clustering_handles_fewer_distinct_points_than_clusters(spark, tmp_path):
    features = [
        {"fid": n, "shape": shapes.polygon(shapes.box(0.1, 0.1, 0.4))} for n in range(7)
    ]
    rows = collect_tuples(
        models.mining_region_clusters(
            spark, write_tables(tmp_path, active_areas=features)
        )
    )
    assert_same_rows([row[2:] for row in rows], [(0.3, 0.3, 0, 0.3, 0.3)] * 7)
