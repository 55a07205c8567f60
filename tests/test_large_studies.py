"""Market-wide studies bound task size and minimize shuffles."""

from __future__ import annotations

import pytest

from tests.comparison import assert_same_rows
from tests.scans import counted_scans
from tickerloom.analytics import benchmarks
from tickerloom.models.records import exact_roc_auc
from tickerloom.sources.landing import LandingReader


def test_return_ranking_task_count_scales_with_input_size(
    spark, awkward_dir, tmp_path, monkeypatch
):
    expected = benchmarks.proxy_fit(spark, awkward_dir).toArrow()
    bar_count = LandingReader(spark, awkward_dir).read("price_bars").count()
    monkeypatch.setattr(benchmarks, "RANKED_PER_TASK", bar_count // 200)
    with counted_scans(spark, tmp_path / "log") as metrics:
        fits = benchmarks.proxy_fit(spark, awkward_dir).toArrow()
    assert metrics.tasks > 200
    assert_same_rows(fits, expected)


def test_roc_auc_shuffles_once_with_ties_across_partitions_and_batches(spark, tmp_path):
    session, row_count = spark.newSession(), 30_000
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 500)
    scored_df = session.range(row_count).selectExpr(
        "id",
        "nullif(id % 3, 2) AS model",
        "pmod(hash(id), array(1, 40, 100000)[id % 3]) / 1e5 AS probability",
        "int(pmod(hash(id, 1), 3) = 0) AS rose",
    )
    with counted_scans(session, tmp_path / "log") as metrics:
        auc_by_model = dict(exact_roc_auc(scored_df, "rose", ["model"]).collect())
    assert metrics.shuffled < 1.1 * row_count
    scored_pdf = scored_df.toArrow().to_pandas()
    for model, (_, group) in zip([0, 1, None], scored_pdf.groupby(scored_pdf.id % 3)):
        positives = group.rose.sum()
        u_statistic = (
            group.probability.rank() @ group.rose - positives * (positives + 1) / 2
        )
        assert auc_by_model[model] == pytest.approx(
            u_statistic / positives / (len(group) - positives), abs=1e-12
        )
