"""Tests for sketch-based cardinality estimation, using a synthetic document."""

from quayhouse.profiling import elements
from tests.documents import create_inbox_df, invoice


def count_sort_fallback_tasks(plan):
    metric = plan.metrics().get("numTasksFallBacked")
    children = plan.children()
    child_fallbacks = sum(
        count_sort_fallback_tasks(children.apply(i)) for i in range(children.size())
    )
    return child_fallbacks + (metric.get().value() if metric.isDefined() else 0)


def test_approx_cardinality_avoids_sort_fallback_with_many_paths(
    spark, tmp_path, monkeypatch, configure
):
    def fake_materialize(df, purpose):
        df.collect()
        return df

    configure({"spark.sql.adaptive.enabled": "false"})
    monkeypatch.setattr(elements, "materialize", fake_materialize, raising=False)
    body = "".join(f"<E{i}>{text}</E{i}>" for i in range(500) for text in "aba")
    create_inbox_df(spark, {"20250701/AR_1.xml": invoice("N1", body)}).write.parquet(
        str(tmp_path / "inbox_files.parquet")
    )
    profile_df = elements.approx_element_cardinality(spark, str(tmp_path))
    assert (
        sorted(row[2:] for row in profile_df.collect())
        == [(1, 2, 1)] + [(3, 1, 2)] * 500
    )
    assert (
        count_sort_fallback_tasks(profile_df._jdf.queryExecution().executedPlan()) == 0
    )
