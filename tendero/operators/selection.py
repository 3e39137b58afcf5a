"""Document selection, numbering resolutions and eligibility.

A selection names one document type and optional date, store, till and
ticket filters.  Only the filters asked for become predicates, so Catalyst
pushes date bounds into the Parquet scan of the headers.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tendero.functions.codes import SALE_TYPE_TERMS, TERMS_CODES, lookup
from tendero.functions.dates import add_months_month_end
from tendero.functions.joins import broadcast_if_bounded
from tendero.functions.keys import CREDIT_NOTE, DOC_KEY, INVOICE

HEADER_COLUMNS = DOC_KEY + ["cod_clte", "pre_reso", "fec_oper", "tkt_hora", "fec_venc",
                            "cufe", "tip_vent", "tkt_esta"]

RESOLUTION_COLUMNS = ["res_caj_codi", "fec_reso", "nro_inic", "nro_fina"]

# Months a numbering resolution stays valid after its date.
RESOLUTION_VALIDITY_MONTHS = 12


def _as_date(v):
    if v is None or isinstance(v, dt.date):
        return v
    return dt.date.fromisoformat(str(v))


@dataclass(frozen=True)
class Selection:
    """Which documents an export or report covers.

    ``doc_type`` is 0 (invoice) or 21 (credit note).  At least one of the
    five filters is required, and dates come as a pair; an omitted filter
    still excludes NULLs in its column.
    """

    doc_type: int
    date_from: dt.date | str | None = None
    date_to: dt.date | str | None = None
    store: str | None = None
    till: str | None = None
    ticket: int | None = None

    def __post_init__(self):
        object.__setattr__(self, "date_from", _as_date(self.date_from))
        object.__setattr__(self, "date_to", _as_date(self.date_to))
        if self.doc_type not in (INVOICE, CREDIT_NOTE):
            raise ValueError(f"doc_type must be {INVOICE} or {CREDIT_NOTE}, not {self.doc_type!r}")
        if (self.date_from is None) != (self.date_to is None):
            raise ValueError("give both date_from and date_to, or neither")
        if all(v is None for v in (self.date_from, self.store, self.till, self.ticket)):
            raise ValueError("a selection needs a date range, store, till or ticket")

    def params(self) -> dict:
        return {"doc_type": self.doc_type, "date_from": self.date_from, "date_to": self.date_to,
                "store": self.store, "till": self.till, "ticket": self.ticket}


def select_documents(headers: DataFrame, sel: Selection) -> DataFrame:
    """Headers of ``sel.doc_type`` matching the filters, void tickets excluded.

    Repeated header rows stay repeated.  A NULL status never matches.
    """
    c = F.col
    cond = (c("eve_codi") == sel.doc_type) & c("tkt_esta").isNotNull() & (c("tkt_esta") != "X")
    if sel.date_from is not None:
        cond &= c("fec_oper").between(F.lit(sel.date_from), F.lit(sel.date_to))
    else:
        cond &= c("fec_oper").isNotNull()
    for col, v in (("bod_codi", sel.store), ("caj_codi", sel.till), ("tkt_nmro", sel.ticket)):
        cond &= (c(col) == F.lit(v)) if v is not None else c(col).isNotNull()
    return headers.filter(cond).select(*HEADER_COLUMNS)


def _resolutions(resolutions: DataFrame) -> DataFrame:
    # The resolution table is a fixed dimension (stores x tills x permits) that
    # does not grow with sales; it is broadcast after its size is checked.
    return broadcast_if_bounded(resolutions.select(
        "bod_codi", "nro_reso", "pre_reso", F.col("caj_codi").alias("res_caj_codi"),
        "fec_reso", "nro_inic", "nro_fina", "fac_elec"))


def document_resolution(selected: DataFrame, resolutions: DataFrame) -> DataFrame:
    """Each selected header with the resolution rows it points to (left join).

    The join is on store, resolution number and prefix; the till is not part
    of it, so a resolution listed on two tills gives two rows.
    """
    return selected.join(_resolutions(resolutions), ["bod_codi", "nro_reso", "pre_reso"], "left")


def eligible_documents(headers: DataFrame, resolutions: DataFrame, sel: Selection) -> DataFrame:
    """Selected headers allowed into electronic invoicing, with all header columns.

    An invoice is kept once per resolution row whose till issues electronic
    invoices (``fac_elec = 'S'``).  A credit note is kept once per matching
    resolution row, or once with NULL resolution columns when none matches.
    """
    joined = document_resolution(select_documents(headers, sel), resolutions)
    if sel.doc_type == INVOICE:
        joined = joined.filter(F.col("fac_elec") == "S")
    return joined


def einvoice_eligible(headers: DataFrame, resolutions: DataFrame, sel: Selection) -> DataFrame:
    """Eligible header rows with the resolution's till, date and number range."""
    return eligible_documents(headers, resolutions, sel).select(
        *DOC_KEY, "pre_reso", *RESOLUTION_COLUMNS)


def eligible_keys(headers: DataFrame, resolutions: DataFrame, sel: Selection) -> DataFrame:
    """Distinct DOC_KEYs of the eligible documents."""
    return eligible_documents(headers, resolutions, sel).select(*DOC_KEY).distinct()


def document_range(selected: DataFrame, lo: int, hi: int) -> DataFrame:
    """Rows ``lo..hi`` of the selected headers in ticket order, numbered from 1.

    Ties on the ticket are broken by the rest of the key (NULL first), and
    exact repeats take consecutive numbers, so every run gives the same
    slice.

    The rows are dealt to tasks by ranges of that order.  How many rows the
    ranges before it hold says where a range's numbers begin, so only ranges
    that overlap the slice are numbered, each in its own task, and a deep
    page costs no more than the first.
    """
    if not 1 <= lo <= hi:
        raise ValueError("need 1 <= lo <= hi")
    # The date completes the order, so that the slice is the same under any input order even when the key ties.
    order = [F.col(c).asc_nulls_first() for c in ("tkt_nmro", "bod_codi", "caj_codi", "eve_codi", "nro_reso", "fec_oper")]
    ranges = int(selected.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = (selected.select(*DOC_KEY, "fec_oper").repartitionByRange(ranges, *order)
            .withColumn("_range", F.spark_partition_id()).checkpoint(eager=True))
    before = F.sum("count").over(Window.orderBy("_range")) - F.col("count")  # a row for each range
    needed = (rows.groupBy("_range").count().withColumn("_before", before)
              .where((F.col("_before") < hi) & (F.col("_before") + F.col("count") >= lo)).drop("count"))
    number = F.row_number().over(Window.partitionBy("_range").orderBy(*order)) + F.col("_before")
    return (rows.join(F.broadcast(needed), "_range").withColumn("row_no", number.cast("bigint"))
            .where(F.col("row_no").between(lo, hi)).select(*DOC_KEY, "row_no", "fec_oper"))


def with_terms(rows: DataFrame, sale_types: DataFrame | None = None) -> DataFrame:
    """Add the payment terms of the sale type, ``vta_tipo`` and ``terms_code``; NULL for unknown sale types.

    ``sale_types`` (``tip_codi, vta_tipo``, a row for each type) replaces the
    built-in map of sale types 1-3 to cash and 4-5 to credit.
    """
    if sale_types is None:
        out = rows.withColumn("vta_tipo", lookup(SALE_TYPE_TERMS, "tip_vent"))
    else:
        out = rows.join(broadcast_if_bounded(sale_types.select(F.col("tip_codi").alias("tip_vent"), "vta_tipo")), "tip_vent", "left")
    return out.withColumn("terms_code", lookup(TERMS_CODES, "vta_tipo").cast("int"))


def document_terms(selected: DataFrame, sale_types: DataFrame | None = None) -> DataFrame:
    """Payment terms of the selected headers; those of unknown sale types drop out."""
    return with_terms(selected, sale_types).where("vta_tipo is not null").select(*DOC_KEY, "tip_vent", "vta_tipo", "terms_code")


def resolution_validity(resolutions: DataFrame) -> DataFrame:
    """Each resolution with ``valid_to`` = its date plus 12 months (month end kept)."""
    return resolutions.select(
        "bod_codi", "nro_reso", "pre_reso", "caj_codi", "fec_reso",
        add_months_month_end(F.col("fec_reso"), RESOLUTION_VALIDITY_MONTHS).alias("valid_to"),
        "nro_inic", "nro_fina")


def resolution_range_audit(headers: DataFrame, resolutions: DataFrame, sel: Selection) -> DataFrame:
    """Eligible rows numbered outside their resolution's range or dated after its validity.

    A row can carry both reasons and then appears twice.  NULL bounds or
    dates raise no reason.
    """
    el = eligible_documents(headers, resolutions, sel).withColumn(
        "valid_to", add_months_month_end(F.col("fec_reso"), RESOLUTION_VALIDITY_MONTHS))
    out_of_range = (F.col("tkt_nmro") < F.col("nro_inic")) | (F.col("tkt_nmro") > F.col("nro_fina"))
    expired = F.col("fec_oper") > F.col("valid_to")
    reasons = F.array(F.when(out_of_range, F.lit("out_of_range")), F.when(expired, F.lit("expired")))
    return (el.select(*DOC_KEY, "res_caj_codi", F.explode(reasons).alias("reason"))
              .filter(F.col("reason").isNotNull()))


RESOLUTION_ROW = ["bod_codi", "caj_codi", "nro_reso", "pre_reso", "fec_reso", "nro_inic", "nro_fina"]


def resolution_usage(headers: DataFrame, resolutions: DataFrame) -> DataFrame:
    """How far each numbering resolution is used, for renewal before it runs out.

    Per resolution row (store, till, number, prefix): distinct invoice
    numbers issued inside its range (a void invoice still uses its number),
    the last of them and the date it was last used, numbers issued outside
    the range, numbers remaining after the last one, and ``valid_to``.

    Tickets are first reduced to distinct numbers per till and resolution,
    then meet the broadcast resolution table map-side; only the small
    per-resolution aggregate is joined back to every resolution row, so no
    resolution becomes a shuffle key for the ticket rows.
    """
    keys = ["bod_codi", "caj_codi", "nro_reso", "pre_reso"]
    r = resolutions.select(*RESOLUTION_ROW).distinct()
    tickets = (headers.filter(F.col("eve_codi") == INVOICE)
               .groupBy(*keys, "tkt_nmro").agg(F.max("fec_oper").alias("fec_oper")))
    inside = F.col("tkt_nmro").between(F.col("nro_inic"), F.col("nro_fina"))
    per = (tickets.join(broadcast_if_bounded(r), keys, "inner")
           .groupBy(*RESOLUTION_ROW)
           .agg(F.count(F.when(inside, 1)).alias("used_numbers"),
                F.max(F.when(inside, F.col("tkt_nmro"))).alias("last_number"),
                F.count(F.when(~inside, 1)).alias("out_of_range_numbers"),
                F.max(F.when(inside, F.col("fec_oper"))).alias("last_used_on")))
    p = per.select(*[F.col(c).alias(f"_{c}") for c in RESOLUTION_ROW], "used_numbers", "last_number",
                   "out_of_range_numbers", "last_used_on")
    same = None
    for c in RESOLUTION_ROW:
        cond = F.col(c).eqNullSafe(F.col(f"_{c}"))
        same = cond if same is None else same & cond
    out = r.join(F.broadcast(p), same, "left")
    return out.select(
        *RESOLUTION_ROW,
        add_months_month_end(F.col("fec_reso"), RESOLUTION_VALIDITY_MONTHS).alias("valid_to"),
        F.coalesce("used_numbers", F.lit(0)).cast("bigint").alias("used_numbers"),
        F.col("last_number").cast("bigint").alias("last_number"),
        F.coalesce("out_of_range_numbers", F.lit(0)).cast("bigint").alias("out_of_range_numbers"),
        (F.col("nro_fina") - F.coalesce(F.col("last_number"), F.col("nro_inic") - 1)).cast("bigint")
        .alias("remaining_numbers"),
        "last_used_on")
