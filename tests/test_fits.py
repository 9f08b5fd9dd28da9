"""Packed rows, penalised fits and clustering against plain NumPy. All rows are made up."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import clustering
from tessera.operators.blocks import Design, PackedRows
from tessera.operators.penalised import Fit, fit_penalised, row_losses, unseen_losses
from tessera.plans import segments, training
from tessera.sources.models import load_model


@pytest.fixture(scope="module")
def sample():
    rng = np.random.default_rng(6)
    x = np.round(rng.normal(size=(300, 4)), 3)
    y = (x @ [1.5, -2, 0, 0.5] + rng.normal(size=300) > 0.3).astype(float)
    return x, y, rng.integers(0, 3, 300)


@pytest.fixture(scope="module")
def packed(spark, sample):
    x, y, fold = sample
    rows = [(a.tolist(), float(b), int(f)) for a, b, f in zip(x, y, fold)]
    table = spark.createDataFrame(rows, "features array<double>, label double, fold int").repartition(7)
    found = PackedRows(table, Design(4), fold="fold")
    yield found
    found.release()


@pytest.mark.parametrize("fan_in", [1000, 2])
def test_sums_over_any_number_of_levels(packed, sample, monkeypatch, fan_in):
    monkeypatch.setattr(PackedRows, "FAN_IN", fan_in)
    x, y, _ = sample
    assert packed.sum(lambda b: b.weighted_sum(b.label, 4), 4) == pytest.approx(y @ x)


def objective(w, x, y, penalty):
    return row_losses(x @ w[:-1] + w[-1], y).mean() + penalty / 2 * (w[:-1] ** 2).sum()


def test_every_fit_is_at_its_minimum(packed, sample):
    x, y, fold = sample
    fits = [Fit(0.01), Fit(1.0), *(Fit(0.1, f) for f in range(3))]
    weights = fit_penalised(packed, fits)
    losses = unseen_losses(packed, fits, weights)
    for fit, w, (n, loss) in zip(fits, weights, losses):
        seen = fold != fit.left_out if fit.left_out is not None else np.ones(len(y), bool)
        residual = 1 / (1 + np.exp(-(x[seen] @ w[:-1] + w[-1]))) - y[seen]
        slope = np.append(residual @ x[seen] / seen.sum() + fit.penalty * w[:-1], residual.mean())
        assert np.abs(slope).max() < 1e-6
        assert n == (~seen).sum() and loss == pytest.approx(row_losses(x[~seen] @ w[:-1] + w[-1], y[~seen]).sum())


def test_one_label_is_an_error(spark):
    table = spark.createDataFrame([([1.0], 1.0), ([2.0], 1.0)], "features array<double>, label double")
    with pytest.raises(ValueError, match="one label"):
        fit_penalised(PackedRows(table, Design(1)), [Fit(0.1)])


def test_penalty_choice_saves_its_model(spark, sf0001, tmp_path):
    path = str(tmp_path / "model")
    rows = training.choose_l2_penalty(spark, sf0001, model_path=path).collect()
    again = training.choose_l2_penalty(spark, sf0001, penalties=(1.0, 0.1, 0.001, 0.01)).collect()
    assert [r.penalty for r in rows] == [0.001, 0.01, 0.1, 1.0]
    assert [r.log_loss for r in again] == pytest.approx([r.log_loss for r in rows])
    assert [r.chosen for r in rows] == [r.log_loss == min(q.log_loss for q in rows) for r in rows]
    model = load_model(spark, path)
    assert model.has_scaler and model.num_features == 25
    with pytest.raises(FileExistsError):
        training.choose_l2_penalty(spark, sf0001, model_path=path)


def test_segments_keep_users_near_their_centre(spark, odd, tmp_path):
    path = str(tmp_path / "centres")
    users = segments.segment_users(spark, odd, centres_path=path).collect()
    shares = {r.id: np.array(r.features[1:]) for r in segments.current_profiles(spark, odd).collect()}
    x, group = np.array([shares[u.id] for u in users]), np.array([u.segment for u in users])
    assert len(users) == len(shares) and set(group) == set(range(8))
    centres = np.array([x[group == k].mean(0) for k in range(8)])
    saved = spark.read.parquet(path).orderBy("segment").collect()
    assert np.allclose([r.centre for r in saved], centres) and [r.users for r in saved] == np.bincount(group).tolist()
    far = np.sqrt(clustering.square_distances(x, centres))
    assert np.allclose([u.distance for u in users], far[np.arange(len(x)), group])
    assert (far.argmin(1) == group).mean() >= 0.99
    assert (far.min(1) ** 2).sum() <= 0.8 * ((x - x.mean(0)) ** 2).sum()


def test_groups_of_few_equal_and_no_vectors(spark):
    table = spark.createDataFrame([(str(i), [float(i // 3), 1.0]) for i in range(6)], "id string, features array<double>")
    dividing, means, sizes = clustering.fit_centres(table, 2, 4)
    found = {r.id: (r.segment, r.distance) for r in clustering.with_group(table, dividing, means).collect()}
    assert all(d == 0 for _, d in found.values()) and len({s for s, _ in found.values()}) == 2 and sizes.sum() == 6
    none = table.where("false")
    assert clustering.with_group(none, *clustering.fit_centres(none, 2, 3)[:2]).count() == 0


def test_blocks_of_one_partition_are_dealt_out(spark):
    rows = spark.range(0, 45_000, numPartitions=1).selectExpr("array(double(id), 1.0) AS features", "double(id % 2) AS label")
    packed = PackedRows(rows, Design(2))
    assert packed.blocks.select(F.spark_partition_id()).distinct().count() > 1
    assert packed.sum(lambda b: b.weighted_sum(b.label, 2), 2).tolist() == [22_500.0 ** 2, 22_500.0]
    packed.release()
