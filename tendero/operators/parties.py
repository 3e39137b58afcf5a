"""Buyers, the issuing company and suppliers, as printed on documents."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendero.functions.codes import (ID_TYPE_CODES, NO_VALUE, NOT_APPLICABLE, PERSON_CODES,
                                     WALK_IN_DISPLAY_NAME, lookup)
from tendero.functions.joins import broadcast_if_bounded, skew_join
from tendero.functions.keys import DOC_KEY
from tendero.functions.text import blank_to_null, spaced


def buyer_identity_columns() -> dict[str, Column]:
    """Buyer id (the id number, else the card), person code and id-type code."""
    return {
        "buyer_id": F.coalesce(blank_to_null("cedula"), blank_to_null("cod_tarj")),
        "person_code": lookup(PERSON_CODES, "tip_clte").cast("int"),
        "id_type_code": lookup(ID_TYPE_CODES, "ide_tipo").cast("int"),
    }


def buyer_identity(buyers: DataFrame) -> DataFrame:
    """One row per buyer record with its id, person code and id-type code."""
    return buyers.select("cod_tarj", *[v.alias(k) for k, v in buyer_identity_columns().items()])


def buyer_name_columns() -> dict[str, Column]:
    """Display, given and family names, keeping spaces around missing parts.

    A company (type J, or id type NIT) shows its registered name, else its
    given or family names.  A person shows the four name parts, else the
    two free-text names, else ``consumidor final``.  Given and family names
    are split for persons (type N or unknown) and ``[NA]`` for others.
    """
    c = {k: blank_to_null(k) for k in ("nit_desc", "nombres", "apellidos", "cli_nom1",
                                       "cli_nom2", "cli_ape1", "cli_ape2")}
    four = spaced(c["cli_nom1"], c["cli_nom2"], c["cli_ape1"], c["cli_ape2"])
    two = spaced(c["nombres"], c["apellidos"])
    company = (F.col("tip_clte") == "J") | (F.col("ide_tipo") == "NIT")
    display = (F.when(company.eqNullSafe(True), F.coalesce(c["nit_desc"], c["nombres"], c["apellidos"]))
                .when(four != "   ", four)
                .when(two != " ", two)
                .otherwise(F.lit(WALK_IN_DISPLAY_NAME)))
    person = F.col("tip_clte").isNull() | (F.col("tip_clte") == "N")
    given = spaced(c["cli_nom1"], c["cli_nom2"])
    family = spaced(c["cli_ape1"], c["cli_ape2"])
    return {
        "display_name": display,
        "given_names": F.when(person, F.when(given != " ", given)
                              .otherwise(F.coalesce(c["nombres"], F.lit(NO_VALUE))))
                        .otherwise(F.lit(NOT_APPLICABLE)),
        "family_names": F.when(person, F.when(family != " ", family)
                               .otherwise(F.coalesce(c["apellidos"], F.lit(NO_VALUE))))
                         .otherwise(F.lit(NOT_APPLICABLE)),
    }


def buyer_names(buyers: DataFrame) -> DataFrame:
    """One row per buyer record with the names printed on documents."""
    return buyers.select("cod_tarj", *[v.alias(k) for k, v in buyer_name_columns().items()])


def _looked_up(rows: DataFrame, table: DataFrame | None, key: str, code: str, names: dict[str, str]) -> DataFrame:
    """Add ``code`` and ``names`` (of ``table``'s columns) where ``table`` knows ``key``; NULL where it doesn't.

    Without a table the stored code stands, with no names.  The geography
    tables are small fixed dimensions.
    """
    if table is None:
        nothing = {n: F.lit(None).cast("string") for n in names}
        return rows.withColumns({code: F.col(key).cast("string"), **nothing})
    own = table.columns[0]
    known = table.select(F.col(own).alias(key), F.col(own).cast("string").alias(code), *[F.col(c).alias(n) for n, c in names.items()])
    return rows.join(broadcast_if_bounded(known), key, "left")


def with_geography(buyers: DataFrame, countries: DataFrame | None = None, municipalities: DataFrame | None = None,
                   departments: DataFrame | None = None) -> DataFrame:
    """``buyers`` with codes and names of country, department and municipality.

    Codes and names come from the optional geography tables (``mae_pais``:
    codigo_alfa_2, nombre_comun; ``mae_muni``: mun_codi, mun_desc, ciu_codi;
    ``mae_ciud``: ciu_codi, ciu_desc), so one that a table doesn't know is
    NULL.  The department is the buyer's own city code, else that of the
    municipality.
    """
    out = buyers
    for table, key, code, names in (
            (countries and countries.select("codigo_alfa_2", "nombre_comun"), "cod_pais", "country_code", {"country_name": "nombre_comun"}),
            (municipalities and municipalities.select("mun_codi", "mun_desc", "ciu_codi"), "mun_codi", "municipality_code",
             {"municipality_name": "mun_desc", "_department": "ciu_codi"})):
        out = _looked_up(out, table, key, code, names)
    out = out.withColumn("_department", F.coalesce(F.col("cod_ciud").cast("string"), "_department"))
    return _looked_up(out, departments and departments.select("ciu_codi", "ciu_desc"), "_department", "department_code",
                      {"department_name": "ciu_desc"}).drop("_department")


def buyer_geography(buyers: DataFrame, countries: DataFrame | None = None, municipalities: DataFrame | None = None,
                    departments: DataFrame | None = None) -> DataFrame:
    """Country, department and municipality of every buyer record; see ``with_geography``."""
    return with_geography(buyers, countries, municipalities, departments).select(
        "cod_tarj", "country_code", "country_name", "department_code", "department_name", "municipality_code", "municipality_name")


def document_buyer(eligible: DataFrame, buyers: DataFrame) -> DataFrame:
    """Eligible rows joined to the buyer by card; unknown cards drop the document.

    The walk-in card sits on a large share of tickets, so hot cards are
    joined by broadcast and only the others are shuffled by card.
    """
    b = buyers.withColumnRenamed("cod_tarj", "cod_clte")
    return skew_join(eligible, b, ["cod_clte"], "inner")


@dataclass(frozen=True)
class Issuer:
    """The issuing company: identity, regime, address and responsibility codes.

    The defaults describe a placeholder company; pass the real values, or
    build them from the master tables with :func:`issuer_from_tables`.
    """

    emp_nit: str = "900000000-0"
    tip_doc_dian: str = "31"
    dian_regimen: str = "48"
    dian_contribuyente: str = "O-13"
    nom_come: str = "EMPRESA EMISORA"
    emp_dire: str = "CALLE 1 # 1-1"
    act_econ: str = "4711"
    emp_ciud: str = "BOGOTA"
    matricula_merc: str = "0000000"
    dian_cod_resp_fiscal: str = "O-13"
    dian_nom_resp_fiscal: str = "Gran contribuyente"
    mun_codi: str = "11001"
    pai_codi: str = "CO"
    department_code: str = "11"
    department_name: str = "Bogota"
    country_name: str = "Colombia"
    nit_desc: str = "EMPRESA EMISORA"
    nit_tele: str = "0000000"
    dir_email: str = "facturacion@example.com"
    fe_version: str = "1"


def issuer_from_tables(companies: DataFrame, parties: DataFrame, departments: DataFrame, municipalities: DataFrame | None = None,
                       countries: DataFrame | None = None, company: str = "1") -> Issuer:
    """The issuer ``company`` as the master tables describe it.

    ``companies`` holds its tax profile, ``parties`` (``mae_nits``) its
    registered name and contacts, and the geography tables its department
    (that of the party), municipality and country; a municipality or country
    they don't know is left out.  A company, party or department that is
    missing is an error: no valid document could be printed.
    """
    own = companies.where(F.col("emp_codi") == company)
    party = parties.select(F.col("nit_codi").alias("emp_nit"), "nit_desc", "nit_tele", "dir_email", F.col("ciu_codi").alias("_department"))
    found = own.drop("nit_desc", "nit_tele", "dir_email").join(party, "emp_nit").join(
        departments.select(F.col("ciu_codi").alias("_department"), F.col("ciu_desc").alias("department_name")), "_department")
    if municipalities is not None:
        found = found.join(municipalities.select("mun_codi", F.col("ciu_codi").alias("department_code")), "mun_codi", "left")
    if countries is not None:
        found = found.join(countries.select(F.col("codigo_alfa_2").alias("pai_codi"), F.col("nombre_comun").alias("country_name")), "pai_codi", "left")
    rows = found.take(1)
    if not rows:
        raise ValueError(f"company {company!r}, its tax id or its department is not in the tables")
    given = {k: v for k, v in rows[0].asDict().items() if k in Issuer.__dataclass_fields__}
    return Issuer(**{"department_code": None, "country_name": None, **given})


def issuer_columns(issuer: Issuer, prefix: str = "issuer_") -> dict[str, Column]:
    """The issuer as literal columns; attaching it needs no join."""
    return {f"{prefix}{k}": F.lit(v).cast("string") for k, v in asdict(issuer).items()}


def issuer_profile(documents: DataFrame, issuer: Issuer) -> DataFrame:
    """The issuer's identity attached to every document key.

    The tax id is split into its number and check digit, the first and
    second runs of digits.
    """
    from tendero.functions.text import digit_run
    cols = issuer_columns(issuer)
    return (documents.select(*DOC_KEY).withColumns(cols)
            .withColumn("issuer_tax_id", digit_run(F.col("issuer_emp_nit"), 1))
            .withColumn("issuer_check_digit", digit_run(F.col("issuer_emp_nit"), 2)))


def supplier_name_column() -> Column:
    """Registered name for a NIT supplier, else the four name parts with spaces."""
    return F.when(F.col("nit_tipo").eqNullSafe("NIT"), F.col("nit_desc")).otherwise(
        spaced("nit_nom1", "nit_nom2", "nit_ape1", "nit_ape2"))


def item_supplier(items: DataFrame, parties: DataFrame | None = None) -> DataFrame:
    """Supplier code and display name of each item.

    ``parties`` is the third-party table (``mae_nits``).  An unknown supplier
    reads as four empty parts, i.e. three spaces.
    """
    if parties is None:
        parties = items.sparkSession.createDataFrame(
            [], "nit_codi string, nit_tipo string, nit_desc string, nit_nom1 string, "
                "nit_nom2 string, nit_ape1 string, nit_ape2 string")
    n = parties.select("nit_codi", "nit_tipo", "nit_desc", "nit_nom1", "nit_nom2", "nit_ape1", "nit_ape2")
    return (items.select("art_codi", "nit_codi").join(n, "nit_codi", "left")
                 .select("art_codi", F.col("nit_codi").alias("supplier_code"),
                         supplier_name_column().alias("supplier_name")))
