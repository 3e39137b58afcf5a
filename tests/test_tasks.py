"""Steps that sort or group a table's rows get more tasks as the table grows, and return the same rows."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tendero.functions import tasks
from tendero.plans import documents
from tendero.sources import ingest
from tendero.sources.bundle import SalesTables
from frames import rows_of, table

DAY = date(2024, 5, 1)
KEYS = [dict(bod_codi="001", caj_codi="01", eve_codi=0, nro_reso="R1", tkt_nmro=n) for n in range(100)]


@pytest.fixture
def sales(spark):
    """100 invoices with the same three items."""
    lines = [dict(k, tkt_cons=i, cod_barr=item, val_vent=Decimal(119), can_arti=Decimal(1), iva_porc=Decimal(19), ipo_valo=Decimal(0))
             for k in KEYS for i, item in enumerate("AABC", 1)]
    return {"enc_vent": table(spark, "enc_vent", [dict(k, fec_oper=DAY, tkt_esta="G") for k in KEYS]), "det_vent": table(spark, "det_vent", lines),
            "art_frac": table(spark, "art_frac", []), "mae_arti": table(spark, "mae_arti", [dict(art_codi=c) for c in "ABC"])}


@pytest.fixture
def large(spark, monkeypatch):
    """From its call on, the tables count as large ones."""
    yield lambda: (monkeypatch.setattr(tasks, "TASK_ROWS", 10), spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1))
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_document_lines(spark, sales, large):
    t = SalesTables(lines=sales["det_vent"], packs=sales["art_frac"], items=sales["mae_arti"])
    items = lambda: documents.ordered_items(documents.document_bodies(documents.document_line_items(t, sales["enc_vent"])))
    few = rows_of(items())
    large()
    assert len(few) == 100 and items().rdd.getNumPartitions() == 40 and rows_of(items()) == few


def test_ingested_rows(spark, sales, large):
    kept = lambda: ingest.split_table(sales["det_vent"], "det_vent")[0]
    few = rows_of(kept())
    large()
    assert len(few) == 400 and kept().rdd.getNumPartitions() == 40 and rows_of(kept()) == few
