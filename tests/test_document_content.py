"""XML content agrees with the aggregates that have reference queries.

Each serialized invoice is parsed back and compared with the line counts
and printed totals computed by the SQL-checked jobs: the XML and the
aggregates come from separate plans, so a mix-up of keys or lines in the
assembly shows up here.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET

import pytest

from tendero import jobs
from tendero.functions.keys import DOC_KEY


@pytest.fixture(scope="module")
def parsed(spark, small):
    rows = jobs.document_xml(spark, small).collect()
    return {tuple(r[k] for k in DOC_KEY): (r["fec_oper"], ET.fromstring(r["xml"].encode("utf-8"))) for r in rows}


def test_documents_are_unique_per_key(spark, small, parsed):
    assert len(parsed) == jobs.document_xml(spark, small).count()


def test_line_count_and_numbering(spark, small, parsed):
    counts = {tuple(r[k] for k in DOC_KEY): r["line_count"]
              for r in jobs.document_line_count(spark, small).collect()}
    for key, (_, root) in parsed.items():
        items = root.findall("ITE")
        assert root.findtext("ENC/ENC_15") == str(len(items)) == str(counts[key])
        assert [i.findtext("ITE_1") for i in items] == [str(n) for n in range(1, len(items) + 1)]


def test_header_number_date_and_totals(spark, small, parsed):
    totals = {tuple(r[k] for k in DOC_KEY): r for r in jobs.totals_section(spark, small).collect()}
    for key, (fec_oper, root) in parsed.items():
        assert root.findtext("ENC/ENC_7") == fec_oper.isoformat()
        assert root.findtext("ENC/ENC_6").endswith(str(key[3]))
        tot, expected = root.find("TOT"), totals[key]
        assert [tot.findtext(f"TOT_{i}") for i in (1, 3, 5, 7, 11, 13)] == \
            [expected[f"tot_{i}"] for i in (1, 3, 5, 7, 11, 13)]


def test_buyer_block_belongs_to_the_documents_card(spark, small, parsed):
    ids = {r["cod_tarj"]: r["buyer_id"] for r in jobs.buyer_identity(spark, small).collect()}
    names = {}
    for r in jobs.buyer_names(spark, small).collect():
        names.setdefault(r["cod_tarj"], set()).add(r["display_name"])
    assert parsed
    for _, (_, root) in parsed.items():
        card = root.findtext("ENC/ENC_3")
        assert root.findtext("ADQ/ADQ_2") == ids[card]
        assert root.findtext("ADQ/ADQ_6") in names[card]


def test_line_blocks_are_built_after_the_lines_are_grouped(spark, small):
    """Their text is many times as large as the values in it, so it must not pass a shuffle or a sort."""
    plan = jobs.ordered_items(spark, small)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    blocks = [i for i, step in enumerate(plan) if "ITE_1" in step]
    assert blocks and max(blocks) < min(i for i, step in enumerate(plan) if "Aggregate" in step)
