"""Components of long chains and hubs, and text files that come back as they were."""

import datetime
import random
import uuid

from pyspark.sql import functions as F

from featloom.operators.components import linked_components, sharing_components
from featloom.plans.text_import import import_text_tables, imported_table
from featloom.session import work_dir
from featloom.sources.tables import (DEVICE_PACKAGES, OPERATION_LOG, USER_APP_USAGE, USER_BASIC_INFO, SCHEMAS,
                                     DelimitedText)


def _components(links):
    of = {n: n for link in links for n in link}

    def root(n):
        while of[n] != n:
            n = of[n]
        return n
    for a, b in links:
        low, high = sorted((root(a), root(b)))
        of[high] = low
    return {n: root(n) for n in of}


def test_components_of_chains_hubs_and_random_links(spark):
    rng = random.Random(4)
    chain = [(n, n + 1) for n in range(1000, 1300)]
    rng.shuffle(chain)
    links = chain + [(5000 + n, 5000) for n in range(2000)] + [(rng.randrange(900), rng.randrange(900)) for _ in range(500)]
    df = spark.createDataFrame(links + links[:50] + [(n + 1, n) for n, _ in chain[:20]], "a long, b long")
    found = dict(map(tuple, linked_components(df).collect()))
    assert found == _components([link for link in links if link[0] != link[1]])
    assert linked_components(df.limit(0)).count() == 0


def test_accounts_that_share_a_value_directly_or_through_others(spark):
    uses = spark.createDataFrame([(1, "x"), (2, "x"), (2, "y"), (3, "y"), (4, "z"), (3, "own")], "uid long, device string")
    members, devices = sharing_components(uses, "uid", "device")
    assert sorted(map(tuple, members.collect())) == [(1, 1), (2, 1), (3, 1)]
    assert [tuple(r) for r in devices.collect()] == [(1, 3)]


def test_text_files_come_back_unchanged(spark):
    # Made-up texts with everything that delimited files could mix up.
    texts = ['say "hi", now', "two\nlines", "two\r\nlines", "one\rtwo", "\r", " padded ", "back\\slash\\", '"', '\\"', "\t", "007", "a,b", "é中🙂", "nan", None, "#x", "'"]

    def table(name, n):
        kinds = {"bigint": 7 * n - 9, "int": -n, "double": n / 3 if n % 4 else None, "date": datetime.date(2026, 3, 1 + n)}
        return tuple(texts[(n + k) % len(texts)] if f.dataType.simpleString() == "string" else kinds[f.dataType.simpleString()]
                     for k, f in enumerate(SCHEMAS[name]))
    forms = {OPERATION_LOG: DelimitedText(), DEVICE_PACKAGES: DelimitedText(".tsv", "\t", header=False),
             USER_BASIC_INFO: DelimitedText(header=False), USER_APP_USAGE: DelimitedText(header=False)}
    base = work_dir(spark, f"test-text/{uuid.uuid4().hex}")
    for rerun in range(2):
        for name, form in forms.items():
            rows = [table(name, n) for n in range(len(texts) - rerun)] * 2
            form.write(spark.createDataFrame(rows, SCHEMAS[name]), f"{base}/{rerun}", name)
        content = import_text_tables(spark, f"{base}/{rerun}", forms, f"{base}/out")
        for name in forms:
            rows = [table(name, n) for n in range(len(texts) - rerun)] * 2
            found = imported_table(spark, name, f"{base}/out")
            assert found.schema == SCHEMAS[name]
            assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, rows)), name
            first = content.where((F.col("source") == name) & (F.col("attribute") == SCHEMAS[name][1].name)).first()
            assert first["n_rows"] == len(rows)
