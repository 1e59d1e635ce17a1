"""Vectors against all pairs, archives by round trip, and the whole pipeline."""

import base64
import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from tests.conftest import tables
from tidewater.llm import embedding_dedup, warc
from tidewater.llm.components import connected_components


def test_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "CELL_ROWS", 60)
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", 25)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(60, 8))
    vectors = np.repeat(centres, 5, axis=0) + rng.normal(size=(300, 8)) * 0.2
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] + [1.0] * 7), (904, []), (905, [1.0, 2.0])]
    found = {r.vec_id: r for r in embedding_dedup.near_vectors(spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    reach = linked
    for _ in range(9):
        reach = reach @ reach
    assert linked.sum() > 600
    for i in range(300):
        assert (found[i].n_links, found[i].component_id) == (linked[i].sum() - 1, int(np.flatnonzero(reach[i])[0]))
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i, _ in odd)


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}


def test_archives_give_back_every_page(spark, tmp_path):
    html = {1: "<p>ä</p>", 2: None, 3: "<p>ä</p>", 4: "", 5: "\r\n\r\nWARC/1.1\r\n", 6: "x" * 3_000_000, 7: "<p>ä</p>"}
    pages = spark.createDataFrame([(i, None if i == 5 else f"http://a.test/{i} \n", h, "more") for i, h in html.items()],
                                  "page_id bigint, url string, html string, payload string")
    warc.write_archives(pages, f"{tmp_path}/archives")
    found = {r.page_id: r for r in warc.read_archives(spark, f"{tmp_path}/archives").collect()}
    assert len(found) == len(html)
    for i, text in html.items():
        data = (text or "").encode()
        first = min(k for k, other in html.items() if (other or "") == (text or ""))
        row = found[i]
        assert (row.payload_bytes, row.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (row.record_type, row.refers_to) == (("response", None) if first == i else ("revisit", first))
        assert row.payload == (data if first == i else None)


def test_one_record_is_found_by_name():
    records = [(f"r{i}", f"record {i} ".encode() * 50) for i in range(100)]
    archive = warc.Archive(b"".join(piece + warc.BETWEEN for piece in warc.bundle(iter(records), frame_bytes=2000)))
    assert archive.find("r42") == records[42][1] and archive.find("none") is None and len(archive.starts) > 20


def test_no_pages(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], "page_id bigint, url string, html string"), f"{tmp_path}/archives")
    assert warc.read_archives(spark, f"{tmp_path}/archives").count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_pipeline(spark, scale):
    out = run(spark, tables(scale))
    docs = spark.read.parquet(f"{tables(scale)}/documents.parquet")
    assert len(STAGES) == 5 and out.columns == ["doc_id", "source", "n_tokens", "token_ids"]
    assert 0 < out.select("doc_id").distinct().count() < docs.count()
    assert out.where(F.octet_length("token_ids") != 4 * F.col("n_tokens")).count() == 0
