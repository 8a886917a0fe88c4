"""Exact copies and vector codes against plain versions of the same rules."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from dailyseries.llm import codes, copies

# Made-up texts: null and empty ones, one that makes up half of all rows, rare copies, a very long one.
TEXTS = [None, "", "a b", "a b ", "x" * 100_000, "é", "é"] + ["often"] * 60 + [f"text {i % 40}" for i in range(60)]


def test_copies_match_a_plain_grouping(spark):
    rows = [((i * 37) % 1000, t, "kept") for i, t in enumerate(TEXTS)]
    got = copies.copy_groups(spark.createDataFrame(rows, "doc_id long, text string, digest string")).collect()
    groups: dict = {}
    for i, text, _ in rows:
        groups.setdefault(text or "", []).append(i)
    expected = {
        (i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g
    }
    assert len(got) == len(rows) and {tuple(r) for r in got} == expected


def test_one_copy_stays_without_a_doc_id_of_its_own(spark):
    rows = spark.createDataFrame([(None, "a"), (None, "a"), (3, "b"), (3, "b"), (None, "b")], "doc_id long, text string")
    got = copies.copy_groups(rows)
    assert got.where("kept").count() == 2 and got.count() == 5
    assert {r.keep_id for r in got.where("group_size = 3").collect()} == {3}
    folded = copies.copy_groups(rows, normalise=lambda t: F.lit("same"))
    assert folded.where("kept").count() == 1
    assert copies.copy_groups(rows.where("false")).count() == 0
    assert copies.without_copies(spark.createDataFrame([(1, "a", 5), (2, "a", 6)], "doc_id long, text string, row int")).collect() == [(2, "a", 6)]


def plain_codes(x: np.ndarray, parts: int, entries: int, rounds: int):
    """Lloyd's rounds over all rows at once."""
    cut = np.floor(x * 4096).astype(np.int64).reshape(len(x), parts, -1)
    books = cut[:entries].copy()
    for step in range(rounds + 1):
        far = ((cut[:, None] - books[None]) ** 2).sum(3)
        code = far.argmin(1)
        if step < rounds:
            for p in range(parts):
                for e in set(code[:, p].tolist()):
                    books[e, p] = cut[code[:, p] == e, p].sum(0) // (code[:, p] == e).sum()
    return code, far.min(1).sum(1), books.transpose(1, 0, 2)


@pytest.mark.parametrize("n", [5, 700])
def test_codes_match_plain_rounds(spark, n):
    rng = np.random.default_rng(n)
    x = rng.normal(size=(n, 16)) * rng.choice([0.1, 3], size=(n, 1))
    x[n // 2 :] = x[0] + rng.normal(size=(n - n // 2, 16)) * 0.01  # most parts share one entry
    rows = [(i, v.tolist(), i % 3 or None, 7) for i, v in enumerate(x)]
    rows += [(n, None, 1, 7), (n + 1, [None] * 16, 1, 7), (n + 2, [float("inf")] * 16, 1, 7), (n + 3, [1.0], 1, 7)]
    found = codes.compress(spark.createDataFrame(rows, "vec_id long, vector array<double>, label int, error int"))
    got = {r.vec_id: r for r in codes.with_group_error(found.rows, "label").collect()}
    code, error, books = plain_codes(x, 8, 16, 6)
    assert sorted(got) == list(range(n)) and np.array_equal(found.books, books)
    assert all(got[i].codes == code[i].tolist() and got[i].error == error[i] for i in range(n))
    assert all(got[i].group_error == error[i % 3 :: 3].sum() for i in range(n))
    assert found.digest() == hashlib.sha256(",".join(map(str, books.flatten())).encode()).hexdigest()


def test_no_vectors_give_no_codes(spark):
    rows = spark.createDataFrame([(1, None), (2, [1.0, 2.0, 3.0])], "vec_id long, vector array<float>")
    assert codes.compress(rows).rows.count() == 0
    assert codes.compress(rows.where("false")).rows.count() == 0
