"""Streaming deduplication and extract ingest on small made-up files, with a
restart between two arrivals."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

from pyspark.sql import types as T

from tabulark.operators.prediction_log import LOG_COLUMNS
from tabulark.session import ROWS_PER_STATE, sized_state
from tabulark.streaming import extract_stream, prediction_stream

LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("row_no", T.LongType()),
    T.StructField("label", T.DoubleType()), T.StructField("prediction", T.DoubleType()),
    T.StructField("probability", T.DoubleType()), T.StructField("scored_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType())])


def _t(hour: int) -> dt.datetime:
    return dt.datetime(2031, 1, 1, hour)


def _arrive(spark, rows, staging: str, source: str) -> None:
    """Write rows as Parquet in a staging folder, then move the data files
    into the watched folder."""
    spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.parquet(staging)
    os.makedirs(source, exist_ok=True)
    for f in glob.glob(os.path.join(staging, "*.parquet")):
        os.rename(f, os.path.join(source, os.path.basename(staging) + "-" + os.path.basename(f)))


def test_dedup_keeps_earliest_copy_within_and_across_batches(spark):
    root = tempfile.mkdtemp(prefix="tabulark-stream-test-")
    source, out, ck = (os.path.join(root, n) for n in ("source", "out", "ck"))
    # Made-up log rows: record (1, 5) arrives twice in the first file (the
    # later copy first) and once more in the second; (1, 6) only later.
    first = [(1, 5, 1.0, 1.0, 0.9, _t(0), _t(3)), (1, 5, 1.0, 0.0, 0.4, _t(0), _t(2)),
             (2, 5, 0.0, 0.0, 0.1, _t(1), _t(2))]
    second = [(1, 5, 1.0, 1.0, 0.8, _t(0), _t(9)), (1, 6, 0.0, 1.0, 0.7, _t(4), _t(9))]
    _arrive(spark, first, os.path.join(root, "a"), source)
    prediction_stream.start_deduplication(spark, source, LOG_SCHEMA, out, ck).awaitTermination()
    _arrive(spark, second, os.path.join(root, "b"), source)
    prediction_stream.start_deduplication(spark, source, LOG_SCHEMA, out, ck).awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(out).select(*LOG_COLUMNS).collect())
    assert got == sorted([first[1], first[2], second[1]])


def test_extract_ingest_numbers_lines_per_file(spark):
    root = tempfile.mkdtemp(prefix="tabulark-extract-test-")
    source, out, ck = (os.path.join(root, n) for n in ("source", "out", "ck"))
    os.makedirs(source)
    # Made-up extract lines: a comment, a good record, a blank line, a bad one.
    good = "52, Wharf-office, 60817.5, Diploma, 11, Betrothed, Signal-keeper, Lodger, " \
           "Islander, Female, 3155, 0, 27, Northmarch, <=40K"
    with open(os.path.join(source, "x_test_1.csv"), "w") as f:
        f.write("|header\n" + good + "\r\n\n" + good.replace("52", "n/a", 1) + "\n")
    extract_stream.start_ingest(spark, source, out, ck).awaitTermination()
    with open(os.path.join(source, "x_train_2.csv"), "w") as f:
        f.write(good + "\n" + good + "\n")
    extract_stream.start_ingest(spark, source, out, ck).awaitTermination()
    records = sorted((r.file_name, r.line_no, r.split, r.age)
                     for r in extract_stream.ingested_records(spark, out).collect())
    assert records == [("x_test_1.csv", 2, "test", 52), ("x_train_2.csv", 1, "train", 52),
                       ("x_train_2.csv", 2, "train", 52)]
    bad = [(r.file_name, r.line_no, r.reason)
           for r in extract_stream.ingested_quarantine(spark, out).collect()]
    assert bad == [("x_test_1.csv", 4, "bad_number")]


def test_run_metrics_keep_a_few_versions(spark, monkeypatch):
    monkeypatch.setattr(prediction_stream, "VERSIONS", 2)
    root = tempfile.mkdtemp(prefix="tabulark-metrics-test-")
    source, out, ck = (os.path.join(root, n) for n in ("source", "out", "ck"))
    # Made-up log rows, one more right prediction per arrival.
    for i in range(4):
        _arrive(spark, [(1, i, 1.0, 1.0, 0.9, _t(i), _t(i))], os.path.join(root, str(i)), source)
        prediction_stream.start_run_metrics(spark, source, LOG_SCHEMA, out, ck).awaitTermination()
        assert [r.tp for r in prediction_stream.read_run_metrics(spark, out).collect()] == [i + 1]
    assert len(glob.glob(os.path.join(out, "version=*"))) == 2


def test_line_numbers_force_no_broadcast(spark):
    rows = spark.createDataFrame([("f", 0, 0, "a")], "file_name string, _start long, _row_id long, line string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        plan = extract_stream.number_lines(rows)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "Broadcast" not in plan


def test_a_small_stream_keeps_its_state_in_few_partitions(spark):
    before, cores = spark.conf.get("spark.sql.shuffle.partitions"), spark.sparkContext.defaultParallelism
    for n_rows, expected in ((1_000, cores), (100 * ROWS_PER_STATE, max(cores, 100))):
        with sized_state(spark, n_rows):
            assert int(spark.conf.get("spark.sql.shuffle.partitions")) == expected
        assert spark.conf.get("spark.sql.shuffle.partitions") == before
