"""Properties over generated inputs."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from recolytics.functions.columns import grade
from recolytics.operators import regression


@given(st.integers(min_value=0, max_value=10_000), st.integers(min_value=1, max_value=10))
def test_folds_cover_every_row_and_differ_by_at_most_one(n, k):
    sizes = regression.contiguous_folds(n, k)
    assert sum(sizes) == n and len(sizes) == k
    assert max(sizes) - min(sizes) <= 1
    assert sizes == sorted(sizes, reverse=True)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.floats(min_value=-5, max_value=10, allow_nan=False), min_size=1, max_size=30))
def test_grades_never_fall_as_the_score_rises(spark, scores):
    df = spark.createDataFrame([(float(s),) for s in scores], "s double")
    rows = sorted((r.s, r.g) for r in df.select("s", grade("s").alias("g")).collect())
    grades = [g for _, g in rows]
    assert grades == sorted(grades)
    assert all(0 <= g <= 3 for g in grades)


def test_onehot_column_names_differ_ignoring_case():
    from recolytics.operators.features import event_onehot_columns

    # Made-up theme labels that differ only by case, space or width.
    vocab = [("interest", "Wine"), ("interest", "wine"), ("interest", "wine "), ("interest", "ワイン"), ("interest", "ﾜｲﾝ"),
             ("fl", "30"), ("fl", "37.5")]
    cols = event_onehot_columns(vocab, ["fl", "interest"])
    names = [c[2] for c in cols]
    assert len({n.lower() for n in names}) == len(names) == len(vocab)
    assert all(n.replace("_", "").isalnum() for n in names)
