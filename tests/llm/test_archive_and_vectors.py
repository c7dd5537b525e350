"""The web archive and the vector search against what was put in; all rows are made up."""

from __future__ import annotations

import os
from collections import Counter

import duckdb
import numpy as np

from feedlane.llm import topk, warc
from feedlane.session import work_dir


def test_archive_gives_back_every_record(spark):
    page = "<p>" + "é" * 80 + "</p>"
    rows = [(3, "u3", page), (1, "u1\r\nX: y", page), (2, None, "tiny"), (4, "u4", "tiny"), (5, "u5", None), (6, "u6", ""), (None, "u", page)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, digest string")
    folder = work_dir(spark, "archive-test")
    warc.write_archive(pages, folder)
    index = {r.page_id: r for r in warc.read_index(spark, folder).collect()}
    assert (index[1].record_type, index[1].refers_to) == ("response", None)
    assert (index[3].record_type, index[3].refers_to) == ("revisit", 1)
    assert index[None].refers_to == 1 and index[4].record_type == "response"
    records = {r.page_id: r for r in warc.read_records(spark, folder).collect()}
    assert {i: bytes(r.payload).decode() for i, r in records.items()} == {i: html or "" for i, _, html in rows}
    assert bytes(records[1].record).startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    assert bytes(records[1].record).endswith(b"\r\n\r\n" + page.encode() + b"\r\n\r\n")
    assert spark.read.parquet(f"{folder}/payloads").count() == 3


def test_archived_pages_equal_sql(spark, smallest):
    duck = duckdb.connect()
    duck.execute(f"create view pages as select * from '{os.path.join(smallest, 'pages.parquet')}'")
    expected = Counter(duck.execute(warc.ARCHIVED_PAGES_SQL).fetchall())
    assert Counter(tuple(r) for r in warc.archived_pages(spark, smallest).collect()) == expected


def test_top_products_equal_all_products(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(400, 12)) * rng.choice([0.2, 1, 5], (400, 1))
    vectors[100:160] = vectors[100]  # many ties
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1001, [1.0, None] + [0.0] * 10), (1002, [float("nan")] * 12), (None, [1.0] * 12), (7, rows[7][1])]
    table = spark.createDataFrame([(*r, 1.0) for r in rows], "vec_id long, embedding array<double>, norm double")
    got = {}
    for r in topk.top_products(table, "vec_id % 20 = 0", 5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    whole = np.floor(256 * vectors).astype(int)
    for q in range(0, 400, 20):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:5]
        assert got.pop(q) == [(i, scores[i]) for i in order]
    assert not got
    assert topk.top_products(table.limit(0), "vec_id % 20 = 0").count() == 0
