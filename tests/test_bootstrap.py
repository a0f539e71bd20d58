import numpy as np
import pytest

from sylvan.operators.bootstrap import score_differences
from sylvan.operators.metrics import classification_scores
from sylvan.plans.diagnoses import diagnosis_model_differences, scored_rows
from sylvan.sources.tables import read_table


def brute_scores(actual, predicted):
    labels, n = np.union1d(actual, predicted), len(actual)
    pairs = [((actual == k).sum(), (predicted == k).sum(), ((actual == k) & (predicted == k)).sum()) for k in labels]
    right, chance = (actual == predicted).mean(), sum(a * p for a, p, _ in pairs) / n ** 2
    return [right, np.mean([2 * t / (a + p) for a, p, t in pairs]), (right - chance) / (1 - chance) if chance != 1 else np.nan]


def test_limits_match_a_bootstrap_over_rows(spark):
    rng = np.random.default_rng(2)
    n = 200
    actual = rng.choice(["blight", "healthy", "rust"], n, p=[0.6, 0.3, 0.1])
    guesses = [np.where(rng.random(n) < right, actual, rng.choice(["blight", "healthy", "other"], n)) for right in (0.8, 0.6)]
    pairs = spark.createDataFrame([("x", a, g, a, h) for a, g, h in zip(actual.tolist(), guesses[0].tolist(), guesses[1].tolist())],
                                  "k string, actual_a string, predicted_a string, actual_b string, predicted_b string")
    got = {r.metric: r for r in score_differences(pairs, ["k"]).collect()}
    assert got == {r.metric: r for r in score_differences(pairs.repartition(7), ["k"]).collect()}
    apart = []
    for _ in range(4000):
        at = rng.integers(0, n, n)
        apart.append(np.subtract(*(brute_scores(actual[at], g[at]) for g in guesses)))
    for k, metric in enumerate(("accuracy", "macro_f1", "kappa")):
        low, high = np.nanpercentile(np.array(apart)[:, k], [2.5, 97.5])
        row, scores = got[metric], [brute_scores(actual, g)[k] for g in guesses]
        assert (row.n, row.score_a, row.score_b) == (n, pytest.approx(scores[0]), pytest.approx(scores[1]))
        assert abs(row.low - low) < 0.08 * (high - low) and abs(row.high - high) < 0.08 * (high - low)


def test_undefined_kappa_has_no_limits(spark):
    pairs = spark.createDataFrame([("x", "a", "a", "a", "a")] * 3, "k string, actual_a string, predicted_a string, actual_b string, predicted_b string")
    got = {r.metric: tuple(r)[3:] for r in score_differences(pairs, ["k"]).collect()}
    assert got == {"accuracy": (1.0, 1.0, 0.0, 0.0), "macro_f1": (1.0, 1.0, 0.0, 0.0), "kappa": (None,) * 4}


def test_versions_are_compared_on_common_images(spark, sf001):
    rows = scored_rows(read_table(spark, sf001, "leaf_diagnoses")).persist()
    images = {}
    for r in rows.collect():
        images.setdefault((r.model_name, r.model_version), set()).add(r.image_id)
    want = {(a, b): len(images[a] & images[b]) for a in images for b in images if a < b and images[a] & images[b]}
    got = diagnosis_model_differences(spark, sf001).collect()
    assert len(got) == 3 * len(want)
    for r in got:
        a, b = (r.name_a, r.version_a), (r.name_b, r.version_b)
        assert r.n == want[a, b]
    common = images[a] & images[b]
    side = rows.where((rows.model_name == a[0]) & (rows.model_version == a[1]) & rows.image_id.isin(list(common)))
    assert classification_scores(side).first()[r.metric] == pytest.approx(r.score_a)
