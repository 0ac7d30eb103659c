"""Merged drivers, nearest rivals and products bought together, against plain versions."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from samovar.plans import people
from samovar.sources.tables import SCHEMAS, read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merged_drivers(spark, data_root, scratch_dir, folder):
    driver, assignment = (read_table(spark, os.path.join(data_root, folder), name) for name in ("taxi_driver", "taxi_assignment"))
    # A made-up chain over tax ids and passports in turn, from the highest id down.
    top = driver.agg(F.max("id")).first()[0]
    chain = [(top + 1 + i, f"{(i + 1) // 2:012d}", "n", "s", None, None, "AA", str(i // 2)) for i in range(40)]
    driver = driver.union(spark.createDataFrame(chain, SCHEMAS["taxi_driver"]))
    rows = driver.collect()
    lowest = {r.id: r.id for r in rows}
    documents = {}
    for r in rows:
        if re.fullmatch("[0-9]{12}", r.inn):
            documents.setdefault(r.inn, []).append(r.id)
        if r.series is not None and r.passport_number is not None:
            documents.setdefault((r.series, r.passport_number), []).append(r.id)
    while any(len({lowest[i] for i in ids}) > 1 for ids in documents.values()):
        for ids in documents.values():
            low = min(lowest[i] for i in ids)
            lowest |= {i: low for i in ids}
    records, used = Counter(lowest.values()), Counter(lowest.get(r.driver_id) for r in assignment.collect())
    got = people.merge_drivers(spark, driver, assignment, scratch_dir).collect()
    assert sorted(map(tuple, got)) == sorted((i, p, records[p], used[p]) for i, p in lowest.items())
    assert records[lowest[top + 1]] == 40
    assert {r.id for r in spark.read.parquet(f"{scratch_dir}/taxi_driver").collect()} == set(records)
    new = {r.id: r.driver_id for r in spark.read.parquet(f"{scratch_dir}/taxi_assignment").collect()}
    assert new == {r.id: lowest.get(r.driver_id, r.driver_id) for r in assignment.collect()}
