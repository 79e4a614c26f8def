"""Streaming jobs end equal to the batch queries, across restarts, late files and replays."""

import os

from comparison import diff_frames
from pyspark.sql import functions as F

from meteoscope.plans import current, inputs
from meteoscope.sources.landing import read_landed
from meteoscope.streaming import analysis_stream, history_stream, payload_stream


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def _land(df, folder, key, files=3):
    df.repartition(files, key).write.mode("append").parquet(folder)


def test_history_stream_with_late_files_restart_and_replay(spark, data_dir, scratch_dir):
    root = f"{data_dir}/sf0.001"
    lines = read_landed(spark, root, "archive_rows")
    mid = lines.agg(F.expr("(min(batch_id) + max(batch_id)) div 2")).first()[0]
    landing, store, ckpt = (os.path.join(scratch_dir, d) for d in ("in", "store", "ckpt"))
    _land(lines.filter(F.col("batch_id") > mid), landing, "file_name")
    history_stream.stream_history(spark, landing, store, ckpt, 1)
    _land(lines.filter(F.col("batch_id") <= mid), landing, "file_name")
    history_stream.stream_history(spark, landing, store, ckpt, 2)
    expected = _sorted(inputs.history_table(spark, root))
    _land(lines.filter(F.col("batch_id") > mid), landing, "file_name", files=1)
    halves = lines.filter(F.col("line_no") % 2 == 0), lines.filter(F.col("line_no") % 2 == 1)
    for half in halves:
        # Every source file arrives in two parts, in batches of their own.
        _land(half, f"{landing}-parts", "file_name", files=1)
        parts = history_stream.stream_history(spark, f"{landing}-parts", f"{store}-parts",
                                              f"{ckpt}-parts")
    assert _sorted(parts) == expected
    out = history_stream.stream_history(spark, landing, store, ckpt)
    assert _sorted(out) == expected


def test_payload_streams_equal_batch_ingestion(spark, data_dir, scratch_dir):
    root = f"{data_dir}/odd"
    cur = read_landed(spark, root, "current_payloads")
    landing = os.path.join(scratch_dir, "cur")
    _land(cur.filter(F.col("fetched_at") >= "2026-01-01"), landing, "payload_id")
    payload_stream.stream_current_snapshots(spark, landing, f"{scratch_dir}/s1",
                                            f"{scratch_dir}/c1", 2)
    _land(cur.filter(F.col("fetched_at") < "2026-01-01"), landing, "payload_id")
    got = payload_stream.stream_current_snapshots(spark, landing, f"{scratch_dir}/s1",
                                                  f"{scratch_dir}/c1", 2)
    assert _sorted(got) == _sorted(current.ingest_current_payloads(spark, root))
    latest = payload_stream.stream_latest_reading(spark, landing, f"{scratch_dir}/s2",
                                                  f"{scratch_dir}/c2", 2)
    assert _sorted(latest) == _sorted(current.latest_reading(spark, root))
    arch = read_landed(spark, root, "archive_payloads")
    alanding = os.path.join(scratch_dir, "arch")
    _land(arch, alanding, "payload_id")
    days = payload_stream.stream_archive_ingest(spark, alanding, f"{scratch_dir}/s3",
                                                f"{scratch_dir}/c3", 1)
    assert _sorted(days) == _sorted(current.archive_payload_history(spark, root))


def test_analysis_stream_follows_late_history_corrections(spark, data_dir, scratch_dir):
    root = f"{data_dir}/sf0.001"
    snaps = read_landed(spark, root, "snapshot_rows")
    lines = read_landed(spark, root, "archive_rows")
    s_in, h_in = os.path.join(scratch_dir, "s"), os.path.join(scratch_dir, "h")
    _land(snaps, s_in, "file_path")
    mid = lines.agg(F.expr("(min(batch_id) + max(batch_id)) div 2")).first()[0]
    _land(lines.filter(F.col("batch_id") <= mid), h_in, "file_name")
    analysis_stream.stream_climate_analysis(spark, s_in, h_in, f"{scratch_dir}/st",
                                            f"{scratch_dir}/ck", 2)
    _land(lines.filter(F.col("batch_id") > mid), h_in, "file_name")
    got = analysis_stream.stream_climate_analysis(spark, s_in, h_in, f"{scratch_dir}/st",
                                                  f"{scratch_dir}/ck", 2)
    want = current.climate_analysis(spark, root)
    assert diff_frames(got, want) is None


def test_a_late_malformed_line_removes_its_whole_snapshot_file(spark, data_dir, scratch_dir):
    snaps = read_landed(spark, f"{data_dir}/odd", "snapshot_rows").limit(1)
    # Made-up files: the second line of the newer one is too short and lands a batch later.
    first, older, late = (
        snaps.withColumns({"file_path": F.lit(f"current/{run}/2026-03-01_Ville.csv"),
                           "ville": F.lit("Ville"), "line_no": F.lit(line).cast("int"),
                           "n_fields": F.lit(n).cast("int"), "humidite": F.lit(str(line))})
        for run, line, n in (("r2", 1, 15), ("r1", 7, 15), ("r2", 2, 9)))
    s_in, h_in, store, ckpt = (os.path.join(scratch_dir, d) for d in ("s", "h", "st", "ck"))
    _land(read_landed(spark, f"{data_dir}/odd", "archive_rows").limit(0), h_in, "file_name", 1)

    def landed(rows):
        _land(rows, s_in, "file_path", 1)
        got = analysis_stream.stream_climate_analysis(spark, s_in, h_in, store, ckpt)
        return [r.humidite for r in got.collect()]

    assert landed(first.unionByName(older)) == [1]
    assert landed(late) == [7]


def test_history_stream_survives_a_crash_after_publishing(spark, data_dir, scratch_dir,
                                                        monkeypatch):
    root = f"{data_dir}/sf0.001"
    lines = read_landed(spark, root, "archive_rows")
    landing, store, ckpt = (os.path.join(scratch_dir, d) for d in ("in", "store", "ckpt"))
    _land(lines, landing, "file_name")
    real_apply = history_stream.apply_lines
    calls = []

    def apply_then_crash(store_, batch_lines):
        real_apply(store_, batch_lines)
        calls.append(1)
        if len(calls) == 1:
            raise RuntimeError("simulated crash after the table was published")

    monkeypatch.setattr(history_stream, "apply_lines", apply_then_crash)
    try:
        history_stream.stream_history(spark, landing, store, ckpt, 1)
        crashed = False
    except Exception:
        crashed = True
    assert crashed
    monkeypatch.setattr(history_stream, "apply_lines", real_apply)
    out = history_stream.stream_history(spark, landing, store, ckpt, 1)
    assert _sorted(out) == _sorted(inputs.history_table(spark, root))
