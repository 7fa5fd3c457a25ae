"""Vector search, archives and URL lists against plain restatements, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from panelcast.llm import top_inner_products, url_lists, warc


def test_top_k_equals_brute_force_with_ties_and_unusable_vectors(spark):
    draw = random.Random(1)
    rows = [(i, [draw.choice([-0.5, 0.25, 0.126, 1.0]) for _ in range(40)]) for i in range(300)]
    rows += [(i + 300, rows[i][1]) for i in range(50)]
    odd = [(900, None), (950, [None] + [1.0] * 39), (1000, [float("nan")] * 40), (1050, [float("inf")] * 40)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = {}
    for r in top_inner_products.top_k(table, F.col("vec_id") % 50 == 0, 5, 256).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    ints = {i: [math.floor(256 * x) for x in v] for i, v in table.filter(F.col("vec_id") < 900).rdd.map(tuple).collect()}
    for q in range(0, 350, 50):
        scores = sorted((-sum(a * b for a, b in zip(ints[q], v)), i) for i, v in ints.items() if i != q)
        assert got[q] == [(i, -s) for s, i in scores[:5]]
    assert set(got) == set(range(0, 350, 50))


def test_empty_vectors_meet_each_other_only(spark):
    rows = [(0, []), (3, []), (50, [1.0]), (51, [0.5]), (60, [])]
    got = top_inner_products.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0, 5, 256)
    assert sorted(map(tuple, got.collect())) == [(0, 1, 3, 0), (0, 2, 60, 0), (50, 1, 51, 256 * 128)]


def test_a_search_task_holds_only_a_block_of_candidates_at_once(monkeypatch):
    monkeypatch.setattr(top_inner_products, "BLOCK_VALUES", 400)
    draw, held = np.random.default_rng(2), []
    vectors = draw.integers(-9, 9, (3000, 40)).astype(float)
    vectors[1500] *= 2.0**40  # beyond what doubles add up exactly

    def rows(ids, offered):
        flat = pa.array(vectors[ids].ravel())
        columns = [np.zeros(len(ids), np.int32), np.full(len(ids), 40, np.int32), np.full(len(ids), offered), np.array(ids)]
        lists = pa.ListArray.from_arrays(np.arange(0, 40 * len(ids) + 1, 40, dtype=np.int32), flat)
        return pa.RecordBatch.from_arrays([*map(pa.array, columns), lists], ["cell", "width", "offered", "vec_id", "vector"])

    meet = top_inner_products.Best.meet
    monkeypatch.setattr(top_inner_products.Best, "meet", lambda self, ids, block: (held.append(len(ids)), meet(self, ids, block)))
    stream = [rows([0, 7, 9], False), *(rows(range(at, at + 10), True) for at in range(0, 3000, 10))]
    found = pa.Table.from_batches(top_inner_products._search(5)(iter(stream))).to_pylist()
    assert max(held) <= 20 and sum(held) == 3000
    for query in (0, 7, 9):
        scores = sorted((-sum(int(a) * int(b) for a, b in zip(vectors[query], v)), i) for i, v in enumerate(vectors) if i != query)
        assert [(-r["score"], r["vec_id"]) for r in found if r["query_id"] == query] == scores[:5]


def test_archives_store_large_payloads_once_and_read_back(spark, tmp_path):
    page = "<p>é\r\n\r\nWARC/1.1\r\n</p>"
    html = {1: page * 100, 2: page * 100, 3: "small", 4: "small", 5: None, 6: page * 100, 7: "x" * 1000}
    pages = spark.createDataFrame([(i, f"http://a.example/{i}\r\nX: y", h) for i, h in html.items()], "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "warc"))
    rows = {r["page_id"]: r for r in warc.read_records(spark, str(tmp_path / "warc")).collect()}
    for i, text in html.items():
        payload = (text or "").encode()
        assert (rows[i]["payload_bytes"], rows[i]["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (rows[i]["record_type"], rows[i]["refers_to"]) == (("revisit", 6) if i in (1, 2) else ("response", None))
    warc.write_archives(pages.limit(0), str(tmp_path / "none"))
    assert warc.read_records(spark, str(tmp_path / "none")).count() == 0


def test_captures_meet_the_entries_of_their_time(spark):
    day = lambda m, d=1: datetime(2021, m, d)
    entries = [("spam", "bad.example", day(2), True), ("spam", "bad.example", day(4), False), ("adult", "ok.example/x", day(3), True), ("adult", None, day(1), True)]
    captures = [
        (1, "http://www.BAD.example/a", day(1)), (2, "http://www.bad.example/a", day(2)), (3, "http://bad.example", day(3, 31)), (4, "http://bad.example", day(4)),
        (5, "https://ok.example/x/y?z", day(9)), (6, "https://ok.example/xy", day(9)), (7, None, day(9)), (8, "http://bad.example", None), (8, "http://bad.example", None),
    ]
    judged = url_lists.filter_captures(
        spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"),
        spark.createDataFrame(entries, "category string, pattern string, listed_at timestamp, active boolean"),
    ).collect()
    assert len(judged) == len(captures)
    assert {r["page_id"] for r in judged if r["blocked"]} == {2, 3, 5}


def test_blocked_captures_match_a_replay_of_the_lists(spark):
    draw = random.Random(5)
    patterns = ["example", "a.example", "b.a.example", "a.example/x", "a.example/x/y", "c.example"]
    # No two changes of one entry share a moment.
    moments = draw.sample(range(1, 360), 60)
    entries = [(draw.choice(["adult", "spam"]), draw.choice(patterns), datetime.fromordinal(737_791 + m), draw.random() < 0.6) for m in moments]
    places = [("example", []), ("a.example", ["x", "y", "z"]), ("b.a.example", ["x"]), ("c.example", []), ("d.example", ["x"]), ("d.test", [])]
    captures = []
    for page in range(400):
        host, path = draw.choice(places)
        path = path[: draw.randint(0, 3)]
        captures.append((page, "http://" + "/".join([host, *path]), datetime.fromordinal(737_791 + draw.randint(0, 400)), host, path))
    expected = {}
    for page, _, at, host, path in captures:
        names = {".".join(host.split(".")[i:]) for i in range(host.count(".") + 1)} | {"/".join([host, *path[: i + 1]]) for i in range(len(path))}
        state = {}
        for category, pattern, listed, active in sorted(entries, key=lambda e: e[2]):
            if listed <= at and pattern in names:
                state[category, pattern] = active
        expected[page] = sum(state.values())
    judged = url_lists.filter_captures(
        spark.createDataFrame([c[:3] for c in captures], "page_id long, url string, fetched_at timestamp"),
        spark.createDataFrame(entries, "category string, pattern string, listed_at timestamp, active boolean"),
    ).collect()
    assert {r["page_id"]: r["n_active"] for r in judged} == expected
    assert all(r["blocked"] == (expected[r["page_id"]] > 0) for r in judged) and 0 < sum(r["blocked"] for r in judged) < 400
