"""Archives and embedding links against plain Python versions, on rows made up for these tests."""

from __future__ import annotations

import hashlib

import numpy as np

from scorelens.llm import vectors, warc


def test_archived_pages_come_back(spark, scratch):
    shared = "<p>é\r\n\r\n</p>" * 200
    html = {1: shared, 2: "short", 3: shared, 4: None, 5: "short", 6: shared, 7: "y" * 1000}
    urls = {1: "http://A.example.org/x?q=1", 2: None, 3: "http://a.example.org/x?q=1", 4: "http://[bad", 5: "", 6: "a b\nc", 7: "u"}
    pages = spark.createDataFrame([(i, urls[i], html[i]) for i in html], "page_id long, url string, html string")
    captures = warc.write_archives(pages, scratch)
    index = warc.write_index(captures, scratch)
    wanted = captures.select("key", "page_id").union(spark.createDataFrame([("absent", 9)], "key string, page_id long"))
    found = {r.page_id: r for r in warc.read_records(warc.look_up(wanted, index, scratch), scratch).collect()}
    assert set(found) == set(html)
    for page, text in html.items():
        payload = (text or "").encode()
        refers = 6 if page in (1, 3) else None
        assert (found[page].payload_bytes, found[page].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (found[page].record_type, found[page].refers_to) == ("revisit" if refers else "response", refers)
        assert found[page].payload == (None if refers else payload)
    assert warc.url_key(urls[1]) == "org,example,a)/x?q=1"


def test_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "CELL_ROWS", 300)  # several cells
    monkeypatch.setattr(vectors, "PART_ROWS", 100)  # several parts and blocks
    monkeypatch.setattr(vectors, "BLOCK_VALUES", 4000)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(60, 16))
    rows = centres[rng.integers(0, 60, 900)] + rng.normal(size=(900, 16)) * 0.2
    rows[10:30] = rows[9]
    labels = [int(i % 7 == 0) for i in range(900)]
    table = [(i, row.tolist(), label) for i, (row, label) in enumerate(zip(rows, labels))]
    table += [(900, None, 0), (901, [0.0] * 16, 0), (902, [None] + [1.0] * 15, 0), (903, [float("nan")] * 16, 0), (904, rows[9].tolist(), None), (905, [], 0)]
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (np.array(labels)[:, None] == np.array(labels)) & ~np.eye(900, dtype=bool)
    root = np.arange(900)
    while True:
        least = np.minimum(root, np.where(linked, root[None], 900).min(axis=1))
        if (least == root).all():
            break
        root = least
    found = {r.vec_id: r for r in vectors.near_duplicates(spark.createDataFrame(table, "vec_id long, embedding array<double>, label int")).collect()}
    assert [(found[i].n_links, found[i].component_id) for i in range(900)] == list(zip(linked.sum(axis=1).tolist(), root.tolist()))
    assert all(found[i].n_links == 0 and found[i].kept for i in range(900, 906))


def test_no_task_holds_a_whole_label_of_spread_out_vectors(spark, monkeypatch):
    """Vectors without clusters, where no cell can be ruled out, and few links among them."""
    monkeypatch.setattr(vectors, "CELL_ROWS", 200)
    monkeypatch.setattr(vectors, "PART_ROWS", 100)
    monkeypatch.setattr(vectors, "BLOCK_VALUES", 64 * 250)
    held = []
    fill = vectors._Cell.__init__
    monkeypatch.setattr(vectors._Cell, "__init__", lambda cell, rows: held.append(len(rows)) or fill(cell, rows))
    rows = np.random.default_rng(4).normal(size=(1000, 64))
    rows[500:510] = rows[:10] + np.random.default_rng(5).normal(size=(10, 64)) * 0.1
    table = spark.createDataFrame([(i, row.tolist(), 1) for i, row in enumerate(rows)], "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r for r in vectors.near_duplicates(table).collect()}
    assert sum(held) == 1000 and max(held) <= 300
    assert {i: found[i].component_id for i in found if found[i].n_links} == {i: i % 500 for i in [*range(10), *range(500, 510)]}


def test_isolated_pairs_are_found(spark):
    """A few pairs near the edge of the range among many vectors without any link."""
    rng = np.random.default_rng(6)
    rows = rng.normal(size=(6000, 64))
    rows[3001:3600:30] = rows[1:600:30] + rng.normal(size=(20, 64)) * 0.3
    table = spark.createDataFrame([(i, row.tolist(), 1) for i, row in enumerate(rows)], "vec_id long, embedding array<double>, label int")
    linked = vectors.near_duplicates(table).where("n_links > 0").select("vec_id", "component_id").collect()
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    pairs = [(i, i + 3000) for i in range(1, 600, 30) if unit[i] @ unit[i + 3000] >= 0.93]
    assert len(pairs) > 10 and {tuple(r) for r in linked} == {(i, pair[0]) for pair in pairs for i in pair}
