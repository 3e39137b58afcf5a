"""Document selection and paging on hand-built headers, including odd rows."""

from __future__ import annotations

import datetime as dt

import pytest

from tendero.functions.keys import CREDIT_NOTE, INVOICE
from tendero.operators.selection import Selection, document_range, select_documents
from frames import table

D = dt.date


@pytest.fixture(scope="module")
def headers(spark):
    base = dict(bod_codi="001", caj_codi="01", eve_codi=INVOICE, nro_reso="R1", tkt_esta="G", fec_oper=D(2024, 3, 1))
    rows = [
        dict(base, tkt_nmro=1),
        dict(base, tkt_nmro=1),                                   # sent twice
        dict(base, tkt_nmro=2, tkt_esta="X"),                     # void
        dict(base, tkt_nmro=3, tkt_esta=None),                    # no status
        dict(base, tkt_nmro=4, tkt_esta="P"),                     # pending counts as selectable
        dict(base, tkt_nmro=5, fec_oper=D(2024, 4, 1)),
        dict(base, tkt_nmro=6, fec_oper=None),
        dict(base, tkt_nmro=7, bod_codi="002"),
        dict(base, tkt_nmro=8, caj_codi="02"),
        dict(base, tkt_nmro=9, eve_codi=CREDIT_NOTE),
        dict(base, tkt_nmro=10, eve_codi=5),
    ]
    return table(spark, "enc_vent", rows)


def _tickets(df):
    return sorted(r["tkt_nmro"] for r in df.collect())


def test_dates_are_inclusive_and_void_or_unset_status_is_excluded(headers):
    sel = Selection(INVOICE, "2024-03-01", "2024-03-31")
    assert _tickets(select_documents(headers, sel)) == [1, 1, 4, 7, 8]


def test_store_till_and_ticket_filters(headers):
    assert _tickets(select_documents(headers, Selection(INVOICE, store="002"))) == [7]
    assert _tickets(select_documents(headers, Selection(INVOICE, till="02"))) == [8]
    assert _tickets(select_documents(headers, Selection(INVOICE, ticket=5))) == [5]
    # Without a date filter, a NULL date still never matches.
    assert 6 not in _tickets(select_documents(headers, Selection(INVOICE, store="001")))


def test_document_type_is_kept_apart(headers):
    assert _tickets(select_documents(headers, Selection(CREDIT_NOTE, store="001"))) == [9]


@pytest.mark.parametrize("kwargs", [dict(), dict(date_from="2024-01-01"), dict(store="001", doc_type=5)])
def test_incomplete_or_wrong_selections_are_refused(kwargs):
    with pytest.raises(ValueError):
        Selection(**{"doc_type": INVOICE, **kwargs})


def test_pages_number_the_selection_in_ticket_order(headers):
    sel = select_documents(headers, Selection(INVOICE, "2024-01-01", "2024-12-31"))
    whole = sorted((r["row_no"], r["tkt_nmro"]) for r in document_range(sel, 1, 100).collect())
    assert [n for n, _ in whole] == list(range(1, sel.count() + 1))
    assert [t for _, t in whole] == sorted(t for _, t in whole)
    page = sorted((r["row_no"], r["tkt_nmro"]) for r in document_range(sel, 2, 3).collect())
    assert page == whole[1:3]
    with pytest.raises(ValueError):
        document_range(sel, 0, 3)
