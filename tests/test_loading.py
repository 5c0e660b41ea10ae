"""Validated loading on small made-up logs: normalisation, quarantine reasons, reruns."""

import uuid

import pytest
from pyspark.sql import functions as F

from featloom.plans import loading
from featloom.session import work_dir
from featloom.sources.tables import (OPERATION_COLUMNS, OPERATION_SCHEMA, TRANSACTION_COLUMNS,
                                     TRANSACTION_LOG, TRANSACTION_SCHEMA, DelimitedText, read_table)


def _row(columns, **values):
    return tuple(values.get(c) for c in columns)


@pytest.fixture()
def folders(spark):
    base = work_dir(spark, f"test-loading/run-{uuid.uuid4().hex}")
    return f"{base}/tables", f"{base}/out"


def test_operation_log_normalised_and_quarantined(spark, folders):
    tables, out = folders
    # Made-up operations: padded text, 'NaN' and blank values, and invalid rows.
    rows = [
        _row(OPERATION_COLUMNS, uid=1, day=3, mode=" m1 ", time="7:05:09", os="102",
             version="NaN", device2="  ", split="train"),
        _row(OPERATION_COLUMNS, uid=1, day=3, mode=" m1 ", time="7:05:09", os="102",
             version="NaN", device2="  ", split="train"),
        _row(OPERATION_COLUMNS, uid=2, day=40, mode="m2", time="23:59:59", os="7", split="test"),
        _row(OPERATION_COLUMNS, uid=None, day=3, mode="m", time="01:00:00", os="1", split="train"),
        _row(OPERATION_COLUMNS, uid=3, day=31, mode="m", time="01:00:00", os="1", split="train"),
        _row(OPERATION_COLUMNS, uid=4, day=5, mode="m", time="24:00:00", os="1", split="train"),
        _row(OPERATION_COLUMNS, uid=5, day=5, mode="m", time="10:00:00", os="1", split="dev"),
    ]
    spark.createDataFrame(rows, OPERATION_SCHEMA).coalesce(1).write.parquet(
        f"{tables}/operation_log.parquet")
    clean = loading.load_operation_log(spark, tables, out)
    got = sorted(clean.collect(), key=lambda r: (r.uid, r.day))
    assert len(got) == 3
    assert got[0].mode == "m1" and got[0].version is None and got[0].device2 is None
    assert got[2].uid == 2 and got[2].split == "test"
    assert clean.columns == OPERATION_COLUMNS
    quarantine = spark.read.parquet(*[p for p in _runs(spark, out, "quarantine")])
    reasons = {r.uid: r.reason for r in quarantine.collect()}
    assert reasons == {None: "uid is null", 3: "day outside the split's range",
                       4: "time is not H:MM:SS", 5: "split is not train or test"}
    # A rerun replaces the current output rather than adding to it.
    again = loading.load_operation_log(spark, tables, out)
    assert again.count() == 3


def test_transaction_nan_amounts_become_null(spark, folders):
    tables, out = folders
    rows = [_row(TRANSACTION_COLUMNS, uid=1, channel="c", day=2, time="12:00:00",
                 trans_amt=float("nan"), bal=100.0, trans_type1="t", split="train"),
            _row(TRANSACTION_COLUMNS, uid=1, channel="c", day=2, time="12:00:00",
                 trans_amt=12.5, bal=float("nan"), trans_type1="t", merchant="nan",
                 split="train")]
    spark.createDataFrame(rows, TRANSACTION_SCHEMA).write.parquet(
        f"{tables}/transaction_log.parquet")
    got = sorted(loading.load_transaction_log(spark, tables, out).collect(),
                 key=lambda r: r.trans_amt or 0)
    assert got[0].trans_amt is None and got[0].bal == 100.0
    assert got[1].bal is None and got[1].merchant is None


@pytest.mark.parametrize("text", [DelimitedText(), DelimitedText(".tsv", "\t", header=False)])
def test_delimited_text_loads_like_parquet(spark, folders, sf0001, text):
    tables, out = folders
    log = read_table(spark, sf0001, TRANSACTION_LOG)
    log.write.csv(f"{tables}/transaction_log{text.suffix}", sep=text.sep, header=text.header)
    loaded = loading.load_transaction_log(spark, tables, f"{out}/text", text)
    expected = loading.load_transaction_log(spark, sf0001, f"{out}/parquet")
    assert expected.count() > 0
    assert loaded.exceptAll(expected).count() == expected.exceptAll(loaded).count() == 0


def _runs(spark, base, name):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(base)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    runs = sorted(s.getPath().getName() for s in fs.listStatus(path))
    return [f"{base}/{runs[-1]}/{name}"] if runs else []


def test_tables_are_spread_evenly_without_sorting_a_split(spark, tmp_path):
    rows = spark.range(8000).selectExpr("id % 10 AS uid", "CAST(NULL AS INT) AS tag")
    rows.coalesce(1).write.parquet(str(tmp_path / "risk_tags.parquet"))
    table = read_table(spark, str(tmp_path), "risk_tags")
    assert "RoundRobin" not in table._jdf.queryExecution().toString()
    assert table.columns == ["uid", "tag"] and table.exceptAll(rows).isEmpty() and table.count() == 8000
    sizes = table.rdd.mapPartitions(lambda part: [sum(1 for _ in part)]).collect()
    assert len(sizes) == 8 and max(sizes) < 1200
