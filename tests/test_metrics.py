import pytest

from sylvan.operators import metrics
from sylvan.plans import diagnoses as dg
from tests.oracle import assert_same, duck


def _predictions(spark):
    # The ten-row example: class 2 is never predicted.
    rows = [(0, 0)] * 6 + [(0, 1), (1, 0), (1, 1), (2, 0)]
    return spark.createDataFrame(rows, "actual int, predicted int")


def test_hand_computed_scores(spark):
    s = metrics.classification_scores(_predictions(spark)).first()
    assert s.n == 10
    assert s.accuracy == pytest.approx(0.7)
    assert s.macro_f1 == pytest.approx(13 / 30)
    assert s.kappa == pytest.approx(0.25)


def test_confusion_counts_sum_to_rows_and_include_zeros(spark):
    counts = metrics.pair_counts(_predictions(spark), [])
    cm = {(r.actual, r.predicted): r.n for r in metrics.confusion_matrix(counts, []).collect()}
    assert len(cm) == 9 and sum(cm.values()) == 10
    assert cm[(2, 2)] == 0 and cm[(0, 0)] == 6


def test_single_label_kappa_is_null(spark):
    df = spark.createDataFrame([("a", "a")] * 3, "actual string, predicted string")
    s = metrics.classification_scores(df).first()
    assert s.accuracy == 1.0 and s.kappa is None


def test_label_only_predicted_counts_with_f1_zero(spark):
    df = spark.createDataFrame([("a", "a"), ("a", "b")], "actual string, predicted string")
    pc = {r.label: r for r in metrics.per_class_scores(metrics.pair_counts(df, []), []).collect()}
    assert pc["b"].f1 == 0.0 and pc["b"].recall is None and pc["b"].support == 0
    assert metrics.classification_scores(df).first().macro_f1 == pytest.approx((2 / 3) / 2)


def test_empty_input_gives_no_rows(spark):
    df = spark.createDataFrame([], "g string, actual string, predicted string")
    assert metrics.classification_scores(df, ["g"]).count() == 0


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("query,sql", [
    (dg.diagnosis_confusion_matrix, dg.CONFUSION_SQL),
    (dg.diagnosis_accuracy, dg.ACCURACY_SQL),
    (dg.diagnosis_macro_f1, dg.MACRO_F1_SQL),
    (dg.diagnosis_kappa, dg.KAPPA_SQL),
    (dg.diagnosis_scores_by_model, dg.SCORES_SQL),
    (dg.per_class_scores, dg.PER_CLASS_SQL),
])
def test_diagnosis_queries_match_reference_sql(spark, sf001, con, query, sql):
    assert_same(query(spark, sf001), con, sql)


def test_evaluator_reports_each_metric(spark):
    ev = metrics.ClassificationScoreEvaluator("kappa")
    assert ev.evaluate(_predictions(spark)) == pytest.approx(0.25)
    assert metrics.ClassificationScoreEvaluator("macro_f1").evaluate(_predictions(spark)) == pytest.approx(13 / 30)
