"""Streaming jobs: equal to batch, and restart-safe."""

import os

from sylva.plans import risk
from sylva.sources.tables import read_table
from sylva.streaming import risk as risk_stream
from sylva.streaming import svm as svm_stream
from sylva.streaming.common import StreamPaths


def _split_into_files(df, folder, n):
    """Write ``df`` as ``n`` Parquet files delivered one after another."""
    parts = df.randomSplit([1.0] * n, seed=7)
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(os.path.join(folder, f"batch={i}"))
        yield os.path.join(folder, f"batch={i}")


def test_preview_stream_restart_keeps_one_row_per_id(spark, sf001, tmp_path):
    fit = risk.risk_fit(spark, sf001)
    preview = read_table(spark, sf001, "risk_preview")
    staged = str(tmp_path / "staged")
    list(_split_into_files(preview, staged, 3))
    source = str(tmp_path / "landing")
    os.makedirs(source)
    paths = StreamPaths(str(tmp_path / "job"))
    # Deliver the first file, run, stop; then the rest plus a re-delivery.
    files = sorted(os.listdir(staged))
    def deliver(i, name):
        src = os.path.join(staged, files[i])
        for f in os.listdir(src):
            if f.endswith(".parquet"):
                os.link(os.path.join(src, f), os.path.join(source, f"{name}.parquet"))
    deliver(0, "a")
    first = risk_stream.run(spark, source, fit.model_path, paths, max_files_per_trigger=1).count()
    deliver(1, "b")
    deliver(2, "c")
    deliver(0, "a_again")
    final = risk_stream.run(spark, source, fit.model_path, paths, max_files_per_trigger=1)
    rows = final.collect()
    assert first <= len(rows)
    assert len({r.id for r in rows}) == len(rows)
    batch = {(r.id, r.predicted_label) for r in risk.preview_predictions(spark, sf001).collect()}
    assert {(r.id, r.predicted_label) for r in rows} == batch


def test_svm_stream_counts_each_line_once_after_restart(spark, sf001, tmp_path):
    lines = read_table(spark, sf001, "svm_lines")
    source = str(tmp_path / "landing")
    parts = lines.randomSplit([1.0, 1.0], seed=3)
    parts[0].write.parquet(os.path.join(source, "p0"))
    paths = StreamPaths(str(tmp_path / "job"))
    svm_stream.run(spark, source + "/*", paths)
    parts[1].write.parquet(os.path.join(source, "p1"))
    counts = {r.status: r.n_lines for r in svm_stream.run(spark, source + "/*", paths).collect()}
    assert sum(counts.values()) == lines.count()
