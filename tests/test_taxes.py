"""Tax totals of hand-built lines against exact fractions, over the full column types."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date
from decimal import Context, Decimal
from fractions import Fraction

from tendero.functions import tasks
from tendero.functions.keys import DOC_KEY
from tendero.operators import taxes
from tendero.operators.selection import Selection
from frames import rows_of, table

D = Decimal
KEY = dict(bod_codi="001", caj_codi="01", eve_codi=0, nro_reso="R1")


def _rounded(value, places=6):
    if value is None:
        return None
    whole = int(abs(value) * 10 ** places + Fraction(1, 2))
    return (-1 if value < 0 else 1) * D(whole).scaleb(-places, context=Context(prec=60))


def _sum(values):
    known = [v for v in values if v is not None]
    return sum(known, Fraction(0)) if known else None


def test_totals_equal_exact_fractions(spark):
    rng = random.Random(11)
    money = lambda: D(rng.choice([rng.randrange(10 ** 5), rng.randrange(-10 ** 7, 10 ** 18), 10 ** 18 - 1])).scaleb(-2)
    rows = [dict(KEY, tkt_nmro=rng.randrange(120), tkt_cons=rng.randrange(3), cod_barr="7", val_vent=money(),
                 val_dcto=rng.choice([None, D("1.50")]), ipo_valo=D(rng.randrange(10 ** 5)).scaleb(-2),
                 can_arti=rng.choice([D("1.000"), D("0.735"), D("-2.000"), None]),
                 iva_porc=rng.choice([D("19.00"), D("5.25"), D("0.00"), D("-100.00"), D("7.77"), None])) for _ in range(900)]
    lines = table(spark, "det_vent", rows).cache()
    values = defaultdict(list)
    for row in rows:
        v, ipo, q, iva = (None if row[c] is None else Fraction(row[c]) for c in ("val_vent", "ipo_valo", "can_arti", "iva_porc"))
        excise = None if q is None else ipo * q
        base = None if excise is None or iva is None or iva == -100 else (v - excise) / (1 + iva / 100)
        values[row["tkt_nmro"]].append((row["tkt_cons"], row["iva_porc"], v, excise, base, None if base is None else v - excise - base))
    for r in taxes.totals(lines).collect():
        of = list(zip(*values[r.tkt_nmro]))
        vat = _sum(of[5])
        assert (r.gross, r.excise, r.base, r.vat) == (_rounded(_sum(of[2]), 2), _rounded(_sum(of[3])), _rounded(_sum(of[4])), _rounded(vat))
        assert r.net == (None if vat is None else _rounded(_sum(of[2]) - vat))
    by_rate = {(r.tkt_nmro, r.tkt_cons, r.rate): r for r in taxes.tax_by_rate(lines, DOC_KEY + ["tkt_cons"]).collect()}
    by_type = {r.tkt_nmro: r for r in taxes.tax_by_type(lines, DOC_KEY).collect()}
    groups = defaultdict(list)
    for number, found in values.items():
        for cons, rate, _, _, base, vat in found:
            if rate is not None:
                groups[number, cons, rate].append((base, vat))
        taxed = [f for f in found if f[1] is not None]
        assert (number in by_type) == bool(taxed)
        if taxed:
            assert by_type[number].amount == _rounded(_sum(f[5] for f in taxed))
    assert set(by_rate) == set(groups)
    for key, found in groups.items():
        assert (by_rate[key].base, by_rate[key].amount) == (_rounded(_sum(b for b, _ in found)), _rounded(_sum(v for _, v in found)))


def test_more_lines_give_more_tasks(spark, monkeypatch):
    """A task's memory must not grow with the tables."""
    day = date(2024, 5, 1)
    keys = [dict(KEY, tkt_nmro=n) for n in range(100)]
    tables = (table(spark, "enc_vent", [dict(k, fec_oper=day, tkt_esta="G", pre_reso="P") for k in keys]),
              table(spark, "det_vent", [dict(k, tkt_cons=i, cod_barr="A", val_vent=D(119), can_arti=D(1), ipo_valo=D(0), iva_porc=D(19))
                                        for k in keys for i in (1, 1, 2, 3)]),
              table(spark, "art_frac", []), table(spark, "mae_arti", [dict(art_codi="A")]),
              table(spark, "res_dian_hist", [dict(bod_codi="001", nro_reso="R1", pre_reso="P", fac_elec="S")]))
    run = lambda: taxes.line_tax_by_type(*tables, Selection(0, day, day))
    few = rows_of(run())
    assert len(few) == 300
    monkeypatch.setattr(tasks, "TASK_ROWS", 10)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as for many documents
    try:
        assert run().rdd.getNumPartitions() == 40 and rows_of(run()) == few
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
