"""Operators that read optional lookup tables, on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from tendero.operators import parties
from frames import table


def _by(df, key, *columns):
    rows = df.collect()
    assert len({r[key] for r in rows}) == len(rows)
    return {r[key]: tuple(r[c] for c in columns) for r in rows}


@pytest.fixture(scope="module")
def geography(spark):
    return (spark.createDataFrame([("CO", "Colombia")], "codigo_alfa_2 string, nombre_comun string"),
            spark.createDataFrame([("05001", "Medellin", "5"), ("11001", "Bogota", "99")], "mun_codi string, mun_desc string, ciu_codi string"),
            spark.createDataFrame([("5", "Antioquia"), ("11", "Bogota D.C.")], "ciu_codi string, ciu_desc string"))


def test_geography_leaves_out_what_its_tables_do_not_know(spark, geography):
    buyers = table(spark, "cliente", [
        dict(cod_tarj="known", cod_pais="CO", mun_codi="05001"), dict(cod_tarj="own department", cod_pais="CO", mun_codi="05001", cod_ciud=11),
        dict(cod_tarj="unknown", cod_pais="XX", mun_codi="99999", cod_ciud=77), dict(cod_tarj="department missing", mun_codi="11001")])
    columns = ["country_code", "country_name", "department_code", "department_name", "municipality_code", "municipality_name"]
    assert _by(parties.buyer_geography(buyers, *geography), "cod_tarj", *columns) == {
        "known": ("CO", "Colombia", "5", "Antioquia", "05001", "Medellin"),
        "own department": ("CO", "Colombia", "11", "Bogota D.C.", "05001", "Medellin"),
        "unknown": (None,) * 6,
        "department missing": (None, None, None, None, "11001", "Bogota")}
    stored = _by(parties.buyer_geography(buyers), "cod_tarj", *columns)
    assert stored["unknown"] == ("XX", None, "77", None, "99999", None)


def test_issuer_comes_from_its_tables(spark, geography):
    countries, municipalities, departments = geography
    companies = spark.createDataFrame([("1", "800-1", "TENDERO", "05001", "CO"), ("2", "801-2", "OTHER", "05001", "ZZ"), ("3", "802-3", "LOST", None, None)],
                                      "emp_codi string, emp_nit string, nom_come string, mun_codi string, pai_codi string")
    third = spark.createDataFrame([("800-1", "Tendero S.A.", "555", "a@example.com", "11"), ("801-2", "Other", None, None, "5")],
                                  "nit_codi string, nit_desc string, nit_tele string, dir_email string, ciu_codi string")
    of = lambda company: parties.issuer_from_tables(companies, third, departments, municipalities, countries, company)
    one = of("1")
    assert (one.emp_nit, one.nom_come, one.nit_desc, one.nit_tele, one.department_name, one.department_code, one.country_name) == (
        "800-1", "TENDERO", "Tendero S.A.", "555", "Bogota D.C.", "5", "Colombia")
    assert of("2").country_name is None
    with pytest.raises(ValueError, match="'3'"):
        of("3")


def test_supplier_names(spark):
    items = table(spark, "mae_arti", [dict(art_codi=str(i), nit_codi=n) for i, n in enumerate(["A", "B", "missing", None])])
    third = spark.createDataFrame([("A", "NIT", "Molino S.A.", "x", None, None, None), ("B", None, "x", "Ana", None, "Ruiz", None)],
                                  "nit_codi string, nit_tipo string, nit_desc string, nit_nom1 string, nit_nom2 string, nit_ape1 string, nit_ape2 string")
    assert _by(parties.item_supplier(items, third), "art_codi", "supplier_code", "supplier_name") == {
        "0": ("A", "Molino S.A."), "1": ("B", "Ana  Ruiz "), "2": ("missing", "   "), "3": (None, "   ")}
