"""Line operators on small hand-built rows, checked against plain Python."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Context, Decimal, localcontext
from fractions import Fraction

from tendero.operators import lines as ln
from frames import table

D = Decimal
KEY = dict(bod_codi="001", caj_codi="01", eve_codi=0, nro_reso="R1")


def _expected_split(val_vent, ipo, qty, iva):
    """Excise, base and VAT with Python decimals, rounded half away from zero to 6 places."""
    q = D("0.000001")
    with localcontext() as ctx:
        ctx.prec = 60
        excise = None if ipo is None or qty is None else ipo * qty
        if excise is None or val_vent is None or iva is None:
            return excise, None, None
        divisor = 1 + iva / 100
        if divisor == 0:
            return excise, None, None
        base = (val_vent - excise) / divisor
        vat = val_vent - excise - base
        r = lambda v: v.quantize(q, rounding=ROUND_HALF_UP)
        return r(excise), r(base), r(vat)


def test_tax_split_matches_exact_decimal_arithmetic(spark):
    cases = [  # (val_vent, ipo_valo, can_arti, iva_porc)
        (D("11900.00"), D("0.00"), D("1.000"), D("19.00")),
        (D("1000.00"), D("0.00"), D("3.000"), D("0.00")),
        (D("2500.00"), D("100.00"), D("2.500"), D("5.00")),
        (D("999.99"), D("0.00"), D("0.735"), D("19.00")),
        (D("-500.00"), D("0.00"), D("1.000"), D("19.00")),
        (D("700.00"), D("30.00"), D("0.000"), D("19.00")),
        (D("1000.00"), D("0.00"), D("1.000"), None),
        (D("1000.00"), None, D("1.000"), D("19.00")),
        (D("1000.00"), D("0.00"), D("1.000"), D("-100.00")),
        (D("9999999999999999.99"), D("0.00"), D("1.000"), D("19.00")),
    ]
    rows = [dict(KEY, tkt_nmro=i, tkt_cons=1, cod_barr="7700000000001", val_vent=v, ipo_valo=p,
                 can_arti=q, iva_porc=r) for i, (v, p, q, r) in enumerate(cases)]
    out = {r["tkt_nmro"]: r for r in ln.line_tax_split(table(spark, "det_vent", rows)).collect()}
    assert len(out) == len(cases)
    for i, case in enumerate(cases):
        exc, base, vat = _expected_split(*case)
        got = out[i]
        assert (got["excise"], got["base"], got["vat"]) == (exc, base, vat), (case, got)
        if base is not None:
            assert abs(base + vat + exc - case[0]) <= D("0.000002")


def test_tax_split_keeps_repeated_rows(spark):
    row = dict(KEY, tkt_nmro=1, tkt_cons=1, cod_barr="7700000000001", val_vent=D("119.00"),
               ipo_valo=D("0.00"), can_arti=D("1.000"), iva_porc=D("19.00"))
    assert ln.line_tax_split(table(spark, "det_vent", [row, row])).count() == 2


def test_renumber_is_gapless_in_line_order(spark):
    cons = [7, 3, 3, 1, None]
    rows = [dict(KEY, tkt_nmro=1, tkt_cons=c, cod_barr=f"77{i}", val_vent=D("1.00"), can_arti=D("1.000"))
            for i, c in enumerate(cons)]
    rows.append(dict(KEY, tkt_nmro=2, tkt_cons=40, cod_barr="779", val_vent=D("1.00"), can_arti=D("1.000")))
    got = ln.line_renumber(table(spark, "det_vent", rows)).select("tkt_nmro", "tkt_cons", "line_no").collect()
    first = sorted((r["line_no"], r["tkt_cons"]) for r in got if r["tkt_nmro"] == 1)
    assert [n for n, _ in first] == [1, 2, 3, 4, 5]
    assert [c for _, c in first] == [None, 1, 3, 3, 7]
    assert [r["line_no"] for r in got if r["tkt_nmro"] == 2] == [1]


def test_resolve_items_packs_keep_their_code_and_unknown_items_drop(spark):
    items = table(spark, "mae_arti", [dict(art_codi="7700000000001", art_desc="ARROZ 500G", uni_codi="UND")])
    packs = table(spark, "art_frac", [
        dict(art_codi_frac="7700000000099", art_codi="7700000000001", art_desc_frac="ARROZ X12",
             uni_codi="PAC", val_frac=D("12.000")),
        dict(art_codi_frac="7700000000098", art_codi="7799999999999", art_desc_frac="HUERFANO",
             uni_codi="PAC", val_frac=D("6.000")),
    ])
    rows = [dict(KEY, tkt_nmro=1, tkt_cons=i, cod_barr=b, uni_codi="UND", val_vent=D("1.00"))
            for i, b in enumerate(["7700000000001", "7700000000099", "7700000000098", "0000"])]
    got = {r["cod_barr"]: r for r in ln.resolve_line_items(table(spark, "det_vent", rows), packs, items).collect()}
    assert set(got) == {"7700000000001", "7700000000099"}
    assert got["7700000000099"]["item_code"] == "7700000000099"
    assert got["7700000000099"]["description"] == "ARROZ X12"
    assert got["7700000000099"]["parent_code"] == "7700000000001"
    assert got["7700000000001"]["description"] == "ARROZ 500G"


def _rounded(value, places=6):
    """A fraction rounded half away from zero; None stays."""
    if value is None:
        return None
    scaled = abs(value) * 10 ** places
    whole = int(scaled + Fraction(1, 2))
    return (-1 if value < 0 else 1) * D(whole).scaleb(-places, context=WIDE)


WIDE = Context(prec=60)


def test_line_values_equal_exact_fractions_over_the_full_column_types(spark):
    rng = random.Random(7)
    money = lambda: D(rng.choice([rng.randrange(10 ** 6), rng.randrange(-10 ** 6, 10 ** 18), 10 ** 18 - 1, 0])).scaleb(-2)
    rows = [dict(KEY, tkt_nmro=i, tkt_cons=1, cod_barr="7700000000001", val_vent=money(), val_unit=money(),
                 val_dcto=D(rng.randrange(1, 10 ** rng.choice([4, 8, 17]))).scaleb(-2), ipo_valo=D(rng.randrange(10 ** 5)).scaleb(-2),
                 can_arti=rng.choice([D("0.000"), D("1.000"), D("0.735"), D("-2.000"), D("999999999.999"), None]),
                 iva_porc=rng.choice([D("19.00"), D("5.25"), D("0.00"), D("-100.00"), D("-5.00"), D("7.77"), None])) for i in range(600)]
    lines = table(spark, "det_vent", rows).cache()
    by = lambda df: {r["tkt_nmro"]: r for r in df.collect()}
    split, rate, net, discount = (by(f(lines)) for f in (ln.line_tax_split, ln.line_excise_rate, ln.line_net_values, ln.line_discount))
    for row in rows:
        v, u, d, ipo, q, iva = (None if row[c] is None else Fraction(row[c])
                                for c in ("val_vent", "val_unit", "val_dcto", "ipo_valo", "can_arti", "iva_porc"))
        i = row["tkt_nmro"]
        excise = None if q is None else ipo * q
        known = excise is not None and iva is not None and iva != -100
        base = (v - excise) / (1 + iva / 100) if known else None
        vat = v - excise - base if known else None
        assert (split[i]["base"], split[i]["vat"]) == (_rounded(base), _rounded(vat)), row
        wanted = Fraction(0) if v <= 0 else 100 * excise / base if base else None
        assert rate[i]["excise_rate"] == _rounded(wanted), row
        assert net[i]["net"] == _rounded(v - vat if known else None), row
        assert net[i]["net_unit"] == _rounded(u - vat / q if known and q else None), row
        assert (net[i]["goods_class"] == "Bienes Gravados") == (known and vat > 0), row
        before = base + d if known else None
        assert discount[i]["pre_discount_base"] == _rounded(before), row
        if before is None or abs(d / before if before else 0) < 10 ** 7:
            assert discount[i]["ratio"] == _rounded(d / before if before else None, 2), row
