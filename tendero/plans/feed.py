"""Catalog build and per-store JSON feeds.

``catalog_build`` computes every store's catalog rows at once.  A feed is a
JSON array per store; since one store may hold a large share of all rows,
the array is never gathered into one row.  Every catalog row is a fragment
of its store's array, and the fragments in barcode order give the whole.
Stores without rows get the error object instead.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendero.functions.codes import EMPTY_STORE_ERROR
from tendero.operators.catalog import CATALOG_FIELDS, catalog_attributes, catalog_records, sellable_items
from tendero.operators.inventory import (DEFAULT_COMPANY, family_orders, family_sales, net_stock,
                                         publishable_quantity, stock_year_to_date)
from tendero.operators.parties import item_supplier
from tendero.operators.pricing import item_cost, list_price, markup_cascade, quantity_prices
from tendero.sinks.files import write_concatenated_files
from tendero.sources.bundle import SalesTables

def catalog_build(t: SalesTables, as_of: dt.date | str, *, company: str = DEFAULT_COMPANY,
                  stores: Iterable[str] | None = None, avail_pct: Mapping | DataFrame | None = None,
                  markup_pct: Mapping | None = None) -> DataFrame:
    """All requested stores' catalog rows: ``bod_codi`` plus the 19 catalog fields.

    Optional lookups in ``t.lookups``: ``pos_vari_bode`` (store settings:
    sale type and availability share; a store needs a row to publish),
    ``mae_nits`` (suppliers), ``mae_cosp``/``mae_tari``/``item_costs``
    (costs), ``tip_vta_arti``/``tip_vta_sgto``/``tip_vent`` (markups) and
    ``price_tiers``.
    """
    settings = t.lookup("pos_vari_bode")
    store_filter = settings if settings is not None else stores
    sell = sellable_items(t.assortment, t.packs, t.items, store_filter)
    if settings is not None and stores is not None:
        sell = sell.filter(F.col("bod_codi").isin(list(stores)))
    attrs = catalog_attributes(sell, t.assortment, t.packs, t.items)
    suppliers = item_supplier(t.items, t.lookup("mae_nits"))
    costs = item_cost(t.assortment, t.packs, t.items, as_of, company, t.lookup("mae_cosp"),
                      t.lookup("mae_tari"), t.lookup("item_costs"))
    rule_tables = [t.lookup(n) for n in ("tip_vta_arti", "tip_vta_sgto", "tip_vent")]
    markup = markup_pct
    if any(x is not None for x in rule_tables) or settings is not None:
        markup = markup_cascade(t.assortment, t.packs, settings, *rule_tables)
    prices = quantity_prices(t.assortment, list_price(sell, t.assortment, t.packs, t.items, markup),
                             t.lookup("price_tiers"), settings)
    balances = stock_year_to_date(t.ledger, as_of, company)
    sales = family_sales(t.headers, t.lines, t.packs, as_of)
    held = family_orders(t.orders, t.order_lines, t.packs, as_of)
    net = net_stock(sell.select("bod_codi", "cod_barr"), t.packs, balances, sales, held)
    qty = publishable_quantity(net, settings if settings is not None else avail_pct)
    return catalog_records(attrs, suppliers, costs, prices, qty)


def record_json() -> F.Column:
    """One catalog row as a JSON object with the 19 fields in order, NULLs kept."""
    return F.to_json(F.struct(*[F.col(c) for c in CATALOG_FIELDS]), {"ignoreNullFields": "false"})


def catalog_feed(records: DataFrame, stores: Iterable[str] | DataFrame | None = None) -> DataFrame:
    """Feed fragments ``(bod_codi, part, json)``, one per catalog row.

    Concatenating a store's fragments by ``part``, the row's barcode, gives
    its JSON array; a requested store without rows gets one fragment holding
    the error object.  ``stores`` (codes or a table with ``bod_codi``)
    defaults to the stores that have rows.

    The array's brackets go by the store's first and last barcode, which are
    the same however the rows are partitioned.
    """
    recs = (records.select("bod_codi", F.col("codigo_barras").alias("part"), record_json().alias("_record"))
                   .dropDuplicates(["bod_codi", "part"]))
    ends = records.groupBy("bod_codi").agg(F.min("codigo_barras").alias("_first"), F.max("codigo_barras").alias("_last"))
    # One row per store.
    frags = recs.join(F.broadcast(ends), "bod_codi")
    fragment = F.concat(F.when(F.col("part") == F.col("_first"), F.lit("[")).otherwise(F.lit(",")), F.col("_record"),
                        F.when(F.col("part") == F.col("_last"), F.lit("]")).otherwise(F.lit("")))
    out = frags.select("bod_codi", "part", fragment.alias("json"))
    if stores is None:
        return out
    req = stores.select("bod_codi").distinct() if isinstance(stores, DataFrame) else \
        records.sparkSession.createDataFrame([(s,) for s in stores], "bod_codi string")
    missing = req.join(F.broadcast(ends), "bod_codi", "left_anti")
    err = missing.select("bod_codi", F.lit("").alias("part"),
                         F.to_json(F.struct(F.lit(EMPTY_STORE_ERROR).alias("error"),
                                            F.col("bod_codi").alias("cod_bodi"))).alias("json"))
    return out.unionByName(err)


def write_catalog_feed(fragments: DataFrame, out_dir: str) -> None:
    """One file per store, ``{out_dir}/{bod_codi}.json``, each replaced atomically."""
    named = fragments.withColumn("file_name", F.concat(F.col("bod_codi"), F.lit(".json")))
    write_concatenated_files(named, out_dir, "file_name", "part", "json")
