"""Answers about word windows, and where they go."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from monthwise.llm import shared_windows


def test_answers_do_not_depend_on_the_number_of_pieces():
    rng = np.random.default_rng(5)
    asked = [(np.sort(rng.integers(0, 9, 40)), rng.integers(0, 25, 40).astype(np.uint64)) for _ in range(4)]
    holders = {int(k): {int(d) for doc, key in asked for d in doc[key == k]} for k in range(25)}
    expected = sorted((int(d), int(k)) for doc, key in asked for d, k in zip(doc, key) if d > min(holders[int(k)]))
    for pieces in (1, 7, 1000):
        at = shared_windows.Layout(1, pieces)
        batches = [shared_windows._rows(0, at, key.astype(np.int64) % pieces, 0, doc, key, np.ones(40)) for doc, key in asked]
        rows = pa.Table.from_batches(batches).sort_by("piece")
        # Batches end anywhere, also within a piece.
        answers = [shared_windows.unpack(b, shared_windows.ANSWER) for b in shared_windows._answer(True, at)(iter(rows.to_batches(max_chunksize=3)))]
        assert sorted((int(d), int(k)) for doc, key, _ in answers for d, k in zip(doc, key)) == expected


def test_homes_agree_in_spark_and_numpy(spark):
    at = shared_windows.Layout(3, 11)
    ids = [-(1 << 63), -5, 0, 7, 1 << 40, (1 << 63) - 1]
    home = at.home(F.col("id"))
    rows = spark.createDataFrame([(i,) for i in ids], "id long").select(home, at.bucket(home)).collect()
    found = at.home(np.array(ids))
    assert [tuple(r) for r in rows] == list(zip(found.tolist(), at.bucket(found).tolist()))
