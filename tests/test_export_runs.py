"""Export jobs run twice on one folder, and the error log's account of every document."""

from __future__ import annotations

import json

import pytest

from tendero import jobs
from tendero.functions.keys import CREDIT_NOTE, DOC_KEY, INVOICE
from tendero.operators.selection import eligible_documents


def _keys(df):
    return {tuple(r) for r in df.select(*DOC_KEY).distinct().collect()}


@pytest.mark.parametrize("doc_type", [INVOICE, CREDIT_NOTE])
def test_every_eligible_document_is_exported_or_logged(spark, odd, doc_type, tmp_path):
    tables, sel = jobs._doc_tables(spark, odd), jobs._sel(doc_type)
    eligible = _keys(eligible_documents(tables.headers, tables.resolutions, sel))
    exported = _keys(jobs.document_xml(spark, odd, doc_type=doc_type))
    logged = _keys(jobs.export_error_log(spark, odd, doc_type=doc_type, log_dir=str(tmp_path / "log")))
    assert exported and not exported & logged
    assert exported | logged == eligible


def test_log_keeps_rows_of_earlier_runs(spark, small, tmp_path):
    log = str(tmp_path / "log")
    first = jobs.export_rejects(spark, small, log_dir=log).count()
    second = jobs.export_error_log(spark, small, log_dir=log)
    rows = spark.read.parquet(log)
    assert rows.count() == first + second.count() and rows.select("logged_at").distinct().count() == 2
    assert json.loads(rows.first().parameters)["doc_type"] == INVOICE
    assert second.select("logged_at").distinct().count() == 1


def test_status_and_feed_are_replaced_in_the_chosen_folder(spark, small, tmp_path):
    status = str(tmp_path / "status")
    once = sorted(map(str, jobs.export_status_merge(spark, small, table_dir=status).collect()))
    assert sorted(map(str, jobs.export_status_merge(spark, small, table_dir=status).collect())) == once
    feed = str(tmp_path / "feed")
    names = sorted(r.file_name for r in jobs.catalog_feed_write(spark, small, out_dir=feed).collect())
    assert sorted(r.file_name for r in jobs.catalog_feed_write(spark, small, out_dir=feed).collect()) == names
