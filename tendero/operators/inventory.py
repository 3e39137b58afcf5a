"""Stock available to publish: ledger balance net of today's sales and open orders.

Every grouping, window and join carries the store, so one run covers all
stores and stores never affect each other.  Sales and orders are summed per
store and barcode before any join (a map-side partial aggregate), and the
family totals are a window over that small result.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tendero.functions.keys import CREDIT_NOTE, INVOICE
from tendero.functions.numeric import trunc_div

DEFAULT_COMPANY = "1"


def _date(v) -> dt.date:
    return v if isinstance(v, dt.date) else dt.date.fromisoformat(str(v))


def _pack_factor(c: Column) -> Column:
    """Pack factor with 0 and NULL read as 1."""
    return F.when(c.isNull() | (c == 0), F.lit(1).cast("decimal(12,3)")).otherwise(c)


def _signed_units() -> Column:
    sign = F.when(F.col("eve_codi") == INVOICE, F.lit(1)).when(F.col("eve_codi") == CREDIT_NOTE, F.lit(-1))
    return (sign * F.col("can_arti") * _pack_factor(F.col("val_frac"))).cast("decimal(38,6)")


def stock_year_to_date(ledger: DataFrame, as_of, company: str = DEFAULT_COMPANY) -> DataFrame:
    """Ledger balance per store and item from the opening period to ``as_of``'s month.

    Periods are compared as text from ``YYYY00`` to ``YYYYMM``, so the
    opening balance and the months of the year count; other companies never do.
    """
    d = _date(as_of)
    lo, hi = f"{d.year:04d}00", f"{d.year:04d}{d.month:02d}"
    return (ledger.filter((F.col("emp_codi") == company) & F.col("per_codi").between(lo, hi))
                  .groupBy("bod_codi", "art_codi")
                  .agg(F.sum(F.coalesce("can_real", F.lit(0).cast("decimal(12,3)")))
                       .cast("decimal(22,3)").alias("balance")))


def daily_net_sales(headers: DataFrame, lines: DataFrame, as_of) -> DataFrame:
    """Net units per store and barcode sold on ``as_of``; credit notes subtract.

    Posted invoices and notes of the day meet their lines on store, till,
    type and ticket (the resolution is not compared).  Units are counted in
    base units: quantity times the line's pack factor.
    """
    d = _date(as_of)
    h = headers.filter((F.col("tkt_esta") == "G") & (F.col("fec_oper") == F.lit(d))
                       & F.col("eve_codi").isin(INVOICE, CREDIT_NOTE)) \
               .select("bod_codi", "caj_codi", "eve_codi", "tkt_nmro")
    joined = lines.select("bod_codi", "caj_codi", "eve_codi", "tkt_nmro", "cod_barr",
                          "can_arti", "val_frac") \
                  .join(h, ["bod_codi", "caj_codi", "eve_codi", "tkt_nmro"], "inner")
    return (joined.groupBy("bod_codi", "cod_barr")
                  .agg(F.sum(_signed_units()).cast("decimal(38,6)").alias("quantity")))


def open_order_quantity(orders: DataFrame, order_lines: DataFrame, as_of) -> DataFrame:
    """Units held per store and barcode by open orders that have not expired on ``as_of``."""
    d = _date(as_of)
    h = orders.filter((F.col("tkt_esta") == "G") & F.col("eve_codi").isin(INVOICE, CREDIT_NOTE)
                      & (F.col("fec_venc") >= F.lit(d))) \
              .select("bod_codi", "tkt_nmro", "eve_codi")
    joined = order_lines.select("bod_codi", "tkt_nmro", "eve_codi", "cod_barr", "can_arti", "val_frac") \
                        .join(h, ["bod_codi", "tkt_nmro", "eve_codi"], "inner")
    return (joined.groupBy("bod_codi", "cod_barr")
                  .agg(F.sum(_signed_units()).cast("decimal(38,6)").alias("quantity")))


def with_family(df: DataFrame, packs: DataFrame) -> DataFrame:
    """Add ``family``: the pack's parent for a pack barcode, else the barcode."""
    p = packs.select(F.col("art_codi_frac").alias("cod_barr"), F.col("art_codi").alias("_parent"))
    return df.join(p, "cod_barr", "left") \
             .withColumn("family", F.coalesce("_parent", "cod_barr")).drop("_parent")


def family_totals(moved: DataFrame, packs: DataFrame) -> DataFrame:
    """Each moved barcode with the total moved by its pack family in the same store."""
    w = Window.partitionBy("bod_codi", "family")
    return (with_family(moved, packs)
            .withColumn("family_quantity", F.sum("quantity").over(w).cast("decimal(38,6)"))
            .select("bod_codi", "cod_barr", "family", "quantity", "family_quantity"))


def family_sales(headers: DataFrame, lines: DataFrame, packs: DataFrame, as_of) -> DataFrame:
    """Today's net units per barcode with its family's total in the store."""
    return family_totals(daily_net_sales(headers, lines, as_of), packs)


def family_orders(orders: DataFrame, order_lines: DataFrame, packs: DataFrame, as_of) -> DataFrame:
    """Open-order units per barcode with its family's total in the store."""
    return family_totals(open_order_quantity(orders, order_lines, as_of), packs)


def net_stock(assortment: DataFrame, packs: DataFrame, balances: DataFrame,
              sales: DataFrame, held: DataFrame) -> DataFrame:
    """Stock per store and assortment barcode.

    net = balance of the parent item - family sales - family orders, each
    missing term read as 0.  Family totals attach by the barcode itself, so
    a sibling that did not move keeps the full balance.
    """
    p = packs.select(F.col("art_codi_frac").alias("cod_barr"), F.col("art_codi").alias("_parent"),
                     F.col("val_frac").alias("pack_factor"))
    b = balances.select("bod_codi", F.col("art_codi").alias("parent"), "balance")
    s = sales.select("bod_codi", "cod_barr", F.col("family_quantity").alias("_sold"))
    o = held.select("bod_codi", "cod_barr", F.col("family_quantity").alias("_held"))
    zero = F.lit(0).cast("decimal(38,6)")
    out = (assortment.select("bod_codi", "cod_barr")
           .join(p, "cod_barr", "left")
           .withColumn("parent", F.coalesce("_parent", "cod_barr"))
           .join(b, ["bod_codi", "parent"], "left")
           .join(s, ["bod_codi", "cod_barr"], "left")
           .join(o, ["bod_codi", "cod_barr"], "left"))
    net = (F.coalesce(F.col("balance").cast("decimal(38,6)"), zero)
           - F.coalesce("_sold", zero) - F.coalesce("_held", zero)).cast("decimal(38,6)")
    return out.select("bod_codi", "cod_barr", "parent", "pack_factor", net.alias("net"))


def publishable_quantity(net: DataFrame, avail_pct: Mapping[str, object] | DataFrame | None = None) -> DataFrame:
    """Whole units to publish per store and barcode.

    With factor f (the pack's units, 1 for other barcodes or 0/NULL), stock
    is divided by f when f >= 1 and multiplied by it otherwise, then scaled
    by the store's availability percentage (default 100) and truncated
    toward zero from the exact value.  Negative stock is not clamped.

    ``avail_pct`` is a ``{store: pct}`` map or a store settings table with
    ``bod_codi, inv_porc_disp``.
    """
    df = net
    if isinstance(avail_pct, DataFrame):
        df = df.join(avail_pct.select("bod_codi", F.col("inv_porc_disp").alias("_avail")),
                     "bod_codi", "left")
    elif avail_pct:
        from tendero.functions.codes import lookup
        df = df.withColumn("_avail", lookup({k: str(v) for k, v in avail_pct.items()}, "bod_codi"))
    else:
        df = df.withColumn("_avail", F.lit(None))
    return df.select("bod_codi", "cod_barr", "net", _whole_units(F.col("net"), F.col("_avail")).alias("quantity"))


def _whole_units(net: Column, avail_pct: Column) -> Column:
    avail = F.coalesce(avail_pct.cast("decimal(5,2)"), F.lit(100).cast("decimal(5,2)"))
    f = _pack_factor(F.col("pack_factor"))
    scaled = (net.cast("decimal(24,6)") * avail).cast("decimal(25,8)")
    q = F.when(f >= 1, trunc_div(scaled, (f * 100).cast("decimal(16,3)"))) \
         .otherwise(trunc_div((scaled * f).cast("decimal(38,11)"), F.lit(100)))
    return q.cast("bigint")


def negative_stock_items(quantities: DataFrame) -> DataFrame:
    """Store barcodes whose publishable quantity is negative."""
    return quantities.filter(F.col("quantity") < 0).select("bod_codi", "cod_barr", "net", "quantity")
