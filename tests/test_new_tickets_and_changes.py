"""Incremental loads, catalog changes, reconciliation and item pairs, against full loads and plain Python."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tendero import jobs
from tendero.functions.keys import DOC_KEY
from tendero.operators.lines import resolve_line_items
from tendero.sources.incremental import TicketStore
from tendero.sources.schemas import SCHEMAS
from tendero.sources.tables import read_table


def _files(folder):
    return {os.path.join(at, n): os.stat(os.path.join(at, n)).st_mtime_ns for at, _, names in os.walk(folder) for n in names if n.endswith(".parquet")}


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_two_loads_equal_one_and_leave_other_days_alone(spark, request, folder, tmp_path):
    root = request.getfixturevalue(folder)
    headers, lines = (read_table(spark, root, n, normalize=False) for n in ("enc_vent", "det_vent"))
    late = F.coalesce(F.col("fec_grab") > F.lit(jobs.DEFAULT_CUT), F.lit(False))
    parts, whole = TicketStore(spark, str(tmp_path / "parts")), TicketStore(spark, str(tmp_path / "whole"))
    parts.load(headers.where(~late), lines)
    before = _files(f"{parts.path}/enc_vent") | _files(f"{parts.path}/det_vent")
    touched = {r.fec_oper for r in parts.load(headers.where(late), lines.limit(0)).collect()}
    assert touched == {r.fec_oper for r in headers.where(late).select("fec_oper").distinct().collect()}
    after = _files(f"{parts.path}/enc_vent") | _files(f"{parts.path}/det_vent")
    names = {f"fec_oper={d}" if d else "fec_oper=__HIVE_DEFAULT_PARTITION__" for d in touched}
    kept = {f: t for f, t in before.items() if f.split("/")[-2] not in names}
    assert kept and kept.items() <= after.items()
    whole.load(headers, lines)
    rows = lambda df: sorted(map(str, df.collect()))
    for read in (TicketStore.headers, TicketStore.lines, TicketStore.waiting):
        assert rows(read(parts)) == rows(read(whole))
    assert rows(whole.headers()) == rows(headers.distinct())
    assert whole.load(headers, lines).count() == 0 and _files(f"{whole.path}/enc_vent")


def test_lines_wait_for_their_header(spark, small, tmp_path):
    headers, lines = (read_table(spark, small, n, normalize=False) for n in ("enc_vent", "det_vent"))
    store = TicketStore(spark, str(tmp_path / "store"))
    store.load(headers.limit(0), lines)
    assert store.lines().count() == 0 and store.waiting().count() == lines.distinct().count()
    half = F.pmod(F.xxhash64(*DOC_KEY, "tkt_cons"), F.lit(2)) == 0
    late = TicketStore(spark, str(tmp_path / "late"))
    late.load(headers, lines.where(half))
    late.load(headers.limit(0), lines.where(~half))
    store.load(headers, lines.limit(0))
    assert sorted(map(str, late.lines().collect())) == sorted(map(str, store.lines().collect()))


def _rows(spark, table, rows, **columns):
    """``rows`` as rows of ``table``: the given columns, the ticket's key and NULLs."""
    columns = {"bod_codi": F.lit("001"), "caj_codi": F.lit("01"), "eve_codi": F.lit(0), "nro_reso": F.lit("R1")} | columns
    return rows.select(*[columns.get(c, F.lit(None)).cast(kind).alias(c) for c, kind in SCHEMAS[table]])


def test_late_lines_and_new_days_of_stored_tickets(spark, tmp_path):
    store, day = TicketStore(spark, str(tmp_path / "store")), lambda d: dt.date(2024, 5, d) if d else None
    heads = lambda *rows: _rows(spark, "enc_vent", spark.createDataFrame(rows, "t long, d date"), tkt_nmro=F.col("t"), fec_oper=F.col("d"))
    lines = lambda *rows: _rows(spark, "det_vent", spark.createDataFrame(rows, "t long, n int"), tkt_nmro=F.col("t"), tkt_cons=F.col("n"))
    load = lambda h, n: {r.fec_oper for r in store.load(h, n).collect()}
    found = lambda: sorted((r.tkt_nmro, r.tkt_cons, str(r.fec_oper)) for r in store.lines().collect())
    none, first = (0, day(9)), [(1, 1), (1, 2), (2, 1), (3, 1)]
    assert load(heads((1, day(1)), (2, day(2)), (3, None)), lines(*first, (1, 1))) == {day(1), day(2), None}
    stored = [(1, 1, "2024-05-01"), (1, 2, "2024-05-01"), (2, 1, "2024-05-02"), (3, 1, "None")]
    assert found() == stored
    assert load(heads((1, day(1)), (3, None)), lines(*first)) == set() and found() == stored
    assert load(heads(none).limit(0), lines((2, 2), (3, 1))) == {day(2)}  # a late line, and one that is stored
    assert load(heads((1, day(3))), lines((1, 2), (1, 3))) == {day(1), day(3)}
    assert found() == sorted([*stored, (2, 2, "2024-05-02"), (1, 3, "2024-05-01"), *[(1, n, "2024-05-03") for n in (1, 2, 3)]])
    assert store.headers().count() == 4 and store.waiting().count() == 0


def test_a_load_copies_rows_once_before_it_stores_them(spark, tmp_path):
    shared = spark.sparkContext._jsc.sc().getCheckpointDir().get().removeprefix("file:")
    size = lambda folder: sum(os.path.getsize(os.path.join(at, n)) for at, _, names in os.walk(folder) for n in names)
    ids, before = spark.range(60_000), size(os.path.dirname(shared))
    headers = _rows(spark, "enc_vent", ids.where("id % 6 = 0"), tkt_nmro=F.col("id"), fec_oper=F.date_add(F.lit("2024-05-01"), (F.col("id") % 4).cast("int")))
    lines = _rows(spark, "det_vent", ids, tkt_nmro=F.col("id") - F.col("id") % 6, tkt_cons=F.col("id") % 6, cod_barr=F.md5(F.col("id").cast("string")))
    store = TicketStore(spark, str(tmp_path / "store"))
    store.load(headers, lines)
    assert store.lines().count() == 60_000 and size(os.path.dirname(shared)) - before < 1.5 * size(store.path)


def test_reconciliation_accounts_for_every_document(spark, odd):
    found = jobs.export_reconciliation(spark, odd)
    assert found.where("n_selected <> n_not_eligible + n_rejected + n_exported").count() == 0
    sums = {r.eve_codi: r for r in found.groupBy("eve_codi").agg(F.sum("n_selected").alias("n"), F.sum("n_exported").alias("exported"),
                                                                F.sum("gross_exported").alias("gross")).collect()}
    for doc_type, r in sums.items():
        exported = jobs.document_xml(spark, odd, doc_type=doc_type).select(*DOC_KEY)
        totals = jobs._tax_job(jobs.taxes.document_totals, spark, odd, jobs.DEFAULT_PERIOD, doc_type).join(exported, DOC_KEY)
        assert (r.exported, r.gross) == (exported.count(), totals.agg(F.sum("gross")).first()[0])
        assert r.n == jobs.select_documents(spark, odd, doc_type).select(*DOC_KEY, "fec_oper").distinct().count()


def test_item_pairs_equal_brute_force(spark, odd):
    t = jobs._t(spark, odd, "headers", "lines", "packs", "items")
    posted = {tuple(r) for r in t.headers.where("tkt_esta = 'G' and eve_codi = 0 and fec_oper between '2024-01-01' and '2024-12-31'").select(*DOC_KEY).collect()}
    baskets = defaultdict(set)
    for *key, item in resolve_line_items(t.lines, t.packs, t.items).select(*DOC_KEY, "parent_code").collect():
        if tuple(key) in posted:
            baskets[tuple(key)].add(item)
    single, pairs = Counter(), Counter()
    for items in baskets.values():
        single.update(items)
        pairs.update(combinations(sorted(items), 2))
    expected = sorted((a, b, n, single[a], single[b], round(n * len(baskets) / (single[a] * single[b]), 9)) for (a, b), n in pairs.items() if n >= 3)
    found = jobs.items_bought_together(spark, odd, min_together=3).collect()
    assert expected and sorted((*tuple(r)[:5], round(r.lift, 9)) for r in found) == expected
