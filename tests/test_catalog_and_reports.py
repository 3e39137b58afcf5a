"""Catalog feeds, approximate reports and ingest, checked by round trips and exact versions."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tendero import jobs
from tendero.plans import feed
from tendero.sources.ingest import ingest_tables
from tendero.sources.schemas import SALES_TABLES


@pytest.fixture(scope="module")
def catalog(spark, small):
    t = jobs._t(spark, small, *jobs._CATALOG_ROLES)
    return t, feed.catalog_build(t, jobs.DEFAULT_AS_OF).cache()


def test_feed_files_hold_the_same_rows_as_the_catalog(spark, catalog, tmp_path):
    _, records = catalog
    out = str(tmp_path / "feed")
    feed.write_catalog_feed(feed.catalog_feed(records), out)
    expected = {(r["bod_codi"], r["codigo_barras"]) for r in records.select("bod_codi", "codigo_barras").collect()}
    got = set()
    for name in os.listdir(out):
        assert name.endswith(".json") and not name.startswith(".")
        rows = json.load(open(os.path.join(out, name), encoding="utf-8"))
        got |= {(name[:-5], r["codigo_barras"]) for r in rows}
    assert got == expected


def test_approximate_distinct_buyers_is_close_to_exact(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    approx = {(r["bod_codi"], r["month"]): r["buyers"] for r in jobs.approx_distinct_buyers(spark, root).collect()}
    h = jobs.read_table(spark, root, "enc_vent")
    exact = (h.filter((F.col("tkt_esta") == "G") & (F.col("eve_codi") == 0))
             .groupBy("bod_codi", F.date_format("fec_oper", "yyyy-MM").alias("month"))
             .agg(F.countDistinct("cod_clte").alias("n")).collect())
    assert len(exact) == len(approx)
    for r in exact:
        assert abs(approx[(r["bod_codi"], r["month"])] - r["n"]) <= max(2, 0.05 * r["n"])


def test_basket_quantiles_are_close_to_exact(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = {r["bod_codi"]: (r["p50"], r["p95"]) for r in jobs.approx_basket_quantiles(spark, root).collect()}
    h = jobs.read_table(spark, root, "enc_vent")
    ln = jobs.read_table(spark, root, "det_vent")
    key = ["bod_codi", "caj_codi", "eve_codi", "tkt_nmro", "nro_reso"]
    docs = h.filter((F.col("tkt_esta") == "G") & (F.col("eve_codi") == 0)).select(*key).distinct()
    counts = ln.select(*key).join(docs, key, "left_semi").groupBy(*key).count()
    per_doc = docs.join(counts, key, "left").select("bod_codi", F.coalesce("count", F.lit(0)).alias("n")).toPandas()
    for store, g in per_doc.groupby("bod_codi"):
        values = sorted(g["n"])
        p50, p95 = got[store]
        # An exact rank-based quantile lies within one rank of the approximate one.
        def near(p, q):
            i = max(0, min(len(values) - 1, int(q * len(values))))
            return values[max(0, i - 1)] <= p <= values[min(len(values) - 1, i + 1)]
        assert near(p50, 0.5) and near(p95, 0.95), (store, p50, p95)


def test_ingest_accounts_for_every_row(spark, odd, tmp_path):
    out = str(tmp_path / "ingest")
    counts = {r["table_name"]: r for r in ingest_tables(spark, odd, out).collect()}
    for name in SALES_TABLES:
        raw = pq.read_metadata(f"{odd}/{name}.parquet").num_rows
        assert counts[name]["rows_read"] == raw, name
        assert counts[name]["rows_kept"] + counts[name]["rows_quarantined"] == raw
        kept = spark.read.parquet(f"{out}/{name}")
        assert kept.count() == kept.distinct().count()


def test_feed_write_replaces_the_previous_feed(spark, catalog, tmp_path):
    t, records = catalog
    out = str(tmp_path / "feed")
    earlier = feed.catalog_build(t, "2024-06-30")
    feed.write_catalog_feed(feed.catalog_feed(earlier), out)
    feed.write_catalog_feed(feed.catalog_feed(records), out)
    latest = {}
    for r in records.select("bod_codi", feed.record_json().alias("j")).collect():
        latest.setdefault(r["bod_codi"], []).append(json.loads(r["j"]))
    for store, rows in latest.items():
        on_disk = json.load(open(os.path.join(out, f"{store}.json"), encoding="utf-8"))
        assert sorted(on_disk, key=lambda d: d["codigo_barras"]) == sorted(rows, key=lambda d: d["codigo_barras"])
    assert not [n for n in os.listdir(out) if n.startswith(".")]
