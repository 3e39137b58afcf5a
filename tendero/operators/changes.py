"""What changed in the catalog between two dates.

Stock and cost depend on the date; all else doesn't.  Each table is read
once for both dates: sums are split by a condition on the row's own date, so
the second date costs a few columns and no second scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tendero.functions.codes import lookup
from tendero.functions.keys import CREDIT_NOTE, INVOICE, STORE_ITEM
from tendero.operators.catalog import sellable_items
from tendero.operators.inventory import DEFAULT_COMPANY, _pack_factor, _signed_units, _whole_units, with_family
from tendero.sources.bundle import SalesTables

SIDES = ("from", "to")


def _split(dates: dict[str, dt.date], holds: Callable[[dt.date], Column], value: Column, name: str) -> list[Column]:
    """The sum of ``value`` for each date, over rows that ``holds`` of it, and whether there are any."""
    out = []
    for side, day in dates.items():
        out += [F.sum(F.when(holds(day), value)).alias(f"{name}_{side}"), (F.count_if(holds(day)) > 0).alias(f"{name}_any_{side}")]
    return out


def _family_totals(moved: DataFrame, packs: DataFrame, name: str) -> DataFrame:
    """Each barcode's family total for each date on which the barcode moved itself."""
    family = Window.partitionBy("bod_codi", "family")
    return with_family(moved, packs).select(*STORE_ITEM, *[
        F.when(F.col(f"{name}_any_{s}"), F.sum(f"{name}_{s}").over(family)).alias(f"{name}_{s}") for s in SIDES])


def stock_and_cost(t: SalesTables, dates: dict[str, dt.date], company: str = DEFAULT_COMPANY,
                   avail_pct: Mapping[str, object] | None = None) -> DataFrame:
    """Publishable quantity and unit cost of every sellable store barcode on both ``dates``, keyed ``from`` and ``to``.

    The lookups ``mae_cosp`` and ``mae_tari`` of ``t`` give costs by period
    and store.
    """
    c = F.col
    month = lambda d: f"{d.year:04d}{d.month:02d}"
    in_year = lambda d: c("per_codi").between(f"{d.year:04d}00", month(d))
    either = lambda holds: holds(dates["from"]) | holds(dates["to"])
    balances = (t.ledger.where((c("emp_codi") == company) & either(in_year)).groupBy("bod_codi", c("art_codi").alias("parent"))
                .agg(*_split(dates, in_year, F.coalesce("can_real", F.lit(0)), "balance")))

    ticket = ["bod_codi", "caj_codi", "eve_codi", "tkt_nmro"]
    that_day = lambda d: c("fec_oper") == F.lit(d)
    posted = (c("tkt_esta") == "G") & c("eve_codi").isin(INVOICE, CREDIT_NOTE)
    sold = (t.lines.select(*ticket, "cod_barr", "can_arti", "val_frac")
            .join(t.headers.where(posted & either(that_day)).select(*ticket, "fec_oper"), ticket)
            .groupBy(*STORE_ITEM).agg(*_split(dates, that_day, _signed_units(), "sold")))

    order = ["bod_codi", "tkt_nmro", "eve_codi"]
    still_open = lambda d: c("fec_venc") >= F.lit(d)
    held = (t.order_lines.select(*order, "cod_barr", "can_arti", "val_frac")
            .join(t.orders.where(posted & either(still_open)).select(*order, "fec_venc"), order)
            .groupBy(*STORE_ITEM).agg(*_split(dates, still_open, _signed_units(), "held")))

    in_month = lambda d: c("per_codi") == month(d)
    period = (t.lookup("mae_cosp").where((c("emp_codi") == company) & either(in_month)).groupBy("bod_codi", c("art_codi").alias("parent"))
              .agg(*_split(dates, in_month, c("art_cosp"), "period")))
    tariff = t.lookup("mae_tari").select("bod_codi", c("art_codi").alias("parent"), "art_cost")
    master = t.items.select(c("art_codi").alias("parent"), "art_cosp")

    packs = t.packs.select(c("art_codi_frac").alias("cod_barr"), c("art_codi").alias("_parent"), c("val_frac").alias("pack_factor"))
    rows = (sellable_items(t.assortment, t.packs, t.items).select(*STORE_ITEM).distinct().join(packs, "cod_barr", "left")
            .withColumn("parent", F.coalesce("_parent", "cod_barr"))
            .join(_family_totals(sold, t.packs, "sold"), STORE_ITEM, "left").join(_family_totals(held, t.packs, "held"), STORE_ITEM, "left")
            .join(balances, ["bod_codi", "parent"], "left").join(period, ["bod_codi", "parent"], "left")
            .join(tariff, ["bod_codi", "parent"], "left").join(master, "parent", "left"))
    avail = lookup({k: str(v) for k, v in avail_pct.items()}, "bod_codi") if avail_pct else F.lit(None)
    out = []
    for s in SIDES:
        term = lambda name: F.coalesce(c(f"{name}_{s}").cast("decimal(38,6)"), F.lit(0).cast("decimal(38,6)"))
        net = (term("balance") - term("sold") - term("held")).cast("decimal(38,6)")
        cost = F.coalesce(c(f"period_{s}"), F.when(F.coalesce(c(f"period_any_{s}"), F.lit(False)), None).otherwise(c("art_cost")),
                          c("art_cosp"), F.lit(0)).cast("decimal(18,2)")
        out += [_whole_units(net, avail).alias(f"quantity_{s}"),
                (F.round(cost, 0) * _pack_factor(c("pack_factor"))).cast("decimal(38,3)").alias(f"cost_{s}")]
    return rows.select(*STORE_ITEM, *out)


def catalog_changes(t: SalesTables, date_from: dt.date, date_to: dt.date, company: str = DEFAULT_COMPANY,
                    avail_pct: Mapping[str, object] | None = None) -> DataFrame:
    """Sellable store barcodes whose publishable quantity or cost differs between the two dates."""
    both = stock_and_cost(t, {"from": date_from, "to": date_to}, company, avail_pct)
    same = F.col("quantity_from").eqNullSafe(F.col("quantity_to")) & F.col("cost_from").eqNullSafe(F.col("cost_to"))
    return both.where(~same).select(*STORE_ITEM, "quantity_from", "quantity_to", "cost_from", "cost_to")
