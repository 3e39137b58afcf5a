"""Ready-made jobs over a folder of point-of-sale tables.

Each job has the signature ``job(spark, root, **params) -> DataFrame``:
it reads the tables it needs from ``root`` (``{root}/{table}.parquet``),
runs one operator or plan over all stores, and returns the result lazily.
Jobs that write files put them in the folder that the caller names, or in a
new one under the shared checkpoint folder, and return what they wrote.

Parameters default to one reporting year: documents dated in
``DEFAULT_PERIOD`` and stock as of ``DEFAULT_AS_OF``.  Pass other values
for other periods.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.functions.keys import CREDIT_NOTE, DOC_KEY, INVOICE
from tendero.operators import catalog as cat_ops
from tendero.operators import changes
from tendero.operators import inventory as inv
from tendero.operators import lines as ln
from tendero.operators import parties, pricing, references, reports, selection, taxes
from tendero.operators.selection import Selection
from tendero.plans import documents as docs
from tendero.plans import export as exp
from tendero.plans import feed
from tendero.session import run_dir
from tendero.sinks.files import list_files
from tendero.sources import incremental
from tendero.sources.bundle import SalesTables
from tendero.sources.ingest import ingest_tables
from tendero.sources.tables import read_table

DEFAULT_PERIOD = (dt.date(2024, 1, 1), dt.date(2024, 12, 31))
DEFAULT_AS_OF = dt.date(2024, 12, 31)
# Tickets recorded later belong to a second load.
DEFAULT_CUT = dt.datetime(2024, 10, 1)
# The days between which a catalog update looks for changes.
DEFAULT_CHANGES = (dt.date(2024, 11, 30), dt.date(2024, 12, 31))
# The first page of a paged preview.
DEFAULT_PAGE = (1, 250)


def _t(spark, root, *roles) -> SalesTables:
    return SalesTables.load(spark, root, list(roles))


def _lookups(spark, root, *names) -> dict[str, DataFrame]:
    """Optional tables of ``root`` by name, as they are."""
    return {n: spark.read.parquet(f"{root.rstrip('/')}/{n}.parquet") for n in names}


def _sel(doc_type: int = INVOICE, period=DEFAULT_PERIOD, **kw) -> Selection:
    return Selection(doc_type, period[0], period[1], **kw)


# --- selection ----------------------------------------------------------------

def select_documents(spark: SparkSession, root: str, doc_type: int = INVOICE, period=DEFAULT_PERIOD) -> DataFrame:
    """Headers of one document type dated in the period, void tickets excluded."""
    return selection.select_documents(read_table(spark, root, "enc_vent"), _sel(doc_type, period))


def einvoice_eligible(spark, root, doc_type: int = INVOICE, period=DEFAULT_PERIOD) -> DataFrame:
    """Selected headers allowed into electronic invoicing, with the resolution's details."""
    t = _t(spark, root, "headers", "resolutions")
    return selection.einvoice_eligible(t.headers, t.resolutions, _sel(doc_type, period))


def document_range(spark, root, lo: int = DEFAULT_PAGE[0], hi: int = DEFAULT_PAGE[1],
                   period=DEFAULT_PERIOD) -> DataFrame:
    """A numbered page of the selected invoice headers in ticket order."""
    sel = selection.select_documents(read_table(spark, root, "enc_vent"), _sel(INVOICE, period))
    return selection.document_range(sel, lo, hi)


def document_terms(spark, root, period=DEFAULT_PERIOD) -> DataFrame:
    """Payment terms of the selected invoice headers from their sale type."""
    return selection.document_terms(selection.select_documents(read_table(spark, root, "enc_vent"),
                                                               _sel(INVOICE, period)))


def document_resolution(spark, root, period=DEFAULT_PERIOD) -> DataFrame:
    """Selected invoice headers with the resolution rows they point to."""
    t = _t(spark, root, "headers", "resolutions")
    out = selection.document_resolution(selection.select_documents(t.headers, _sel(INVOICE, period)),
                                        t.resolutions)
    return out.select(*DOC_KEY, "pre_reso", "res_caj_codi", "fac_elec", "fec_reso")


def document_buyer(spark, root, period=DEFAULT_PERIOD) -> DataFrame:
    """Eligible invoices with their buyer record; unknown cards drop out."""
    t = _t(spark, root, "headers", "resolutions", "buyers")
    el = selection.eligible_documents(t.headers, t.resolutions, _sel(INVOICE, period))
    return parties.document_buyer(el, t.buyers).select(*DOC_KEY, "cod_clte", "tip_clte", "ide_tipo",
                                                       "cedula", "fac_elec_email")


def resolution_validity(spark, root) -> DataFrame:
    """Validity window and number range of every numbering resolution."""
    return selection.resolution_validity(read_table(spark, root, "res_dian_hist"))


def resolution_usage(spark, root) -> DataFrame:
    """Numbers used, remaining and out of range per numbering resolution, with its validity."""
    t = _t(spark, root, "headers", "resolutions")
    return selection.resolution_usage(t.headers, t.resolutions)


def resolution_range_audit(spark, root, period=DEFAULT_PERIOD) -> DataFrame:
    """Eligible invoices numbered outside their resolution's range or after its validity."""
    t = _t(spark, root, "headers", "resolutions")
    return selection.resolution_range_audit(t.headers, t.resolutions, _sel(INVOICE, period))


# --- parties --------------------------------------------------------------------

def buyer_identity(spark, root) -> DataFrame:
    """Buyer id, person code and id-type code of every buyer record."""
    return parties.buyer_identity(read_table(spark, root, "cliente"))


def buyer_names(spark, root) -> DataFrame:
    """Printed display, given and family names of every buyer record."""
    return parties.buyer_names(read_table(spark, root, "cliente"))


def buyer_geography(spark, root) -> DataFrame:
    """Country, department and municipality of every buyer record."""
    return parties.buyer_geography(read_table(spark, root, "cliente"))


def issuer_profile(spark, root, period=DEFAULT_PERIOD, issuer: parties.Issuer = parties.Issuer()) -> DataFrame:
    """The issuing company's profile attached to every eligible invoice."""
    t = _t(spark, root, "headers", "resolutions")
    keys = selection.eligible_keys(t.headers, t.resolutions, _sel(INVOICE, period))
    return parties.issuer_profile(keys, issuer)


def item_supplier(spark, root) -> DataFrame:
    """Supplier code and display name of every item."""
    return parties.item_supplier(read_table(spark, root, "mae_arti"), _lookups(spark, root, "mae_nits")["mae_nits"])


# --- lines and taxes ------------------------------------------------------------

def document_lines(spark, root, period=DEFAULT_PERIOD) -> DataFrame:
    """Lines of eligible invoices joined to their header rows."""
    t = _t(spark, root, "headers", "lines", "resolutions")
    el = selection.eligible_documents(t.headers, t.resolutions, _sel(INVOICE, period))
    return ln.document_lines(el, t.lines).select(*DOC_KEY, "tkt_cons", "cod_barr", "can_arti", "val_vent")


def resolve_line_items(spark, root) -> DataFrame:
    """Every line resolved to its item; lines of unknown items drop out."""
    t = _t(spark, root, "lines", "packs", "items")
    return ln.resolve_line_items(t.lines, t.packs, t.items).select(
        *DOC_KEY, "tkt_cons", "cod_barr", "item_code", "parent_code", "description", "unit_code",
        "can_arti", "val_vent")


def line_renumber(spark, root) -> DataFrame:
    """Gapless line numbers per document over the surviving lines."""
    t = _t(spark, root, "lines", "packs", "items")
    return ln.line_renumber(ln.resolve_line_items(t.lines, t.packs, t.items)).select(
        *DOC_KEY, "tkt_cons", "cod_barr", "line_no")


def line_tax_split(spark, root) -> DataFrame:
    """Excise, base and VAT of every line."""
    return ln.line_tax_split(read_table(spark, root, "det_vent"))


def line_excise_rate(spark, root) -> DataFrame:
    """Excise rate of every line."""
    return ln.line_excise_rate(read_table(spark, root, "det_vent"))


def line_tax_unpivot(spark, root) -> DataFrame:
    """Line taxes in long form."""
    return ln.line_tax_unpivot(read_table(spark, root, "det_vent"))


def line_net_values(spark, root) -> DataFrame:
    """Net amount, net unit price and goods class of every line."""
    return ln.line_net_values(read_table(spark, root, "det_vent"))


def line_discount(spark, root) -> DataFrame:
    """Discount detail of every discounted line."""
    return ln.line_discount(read_table(spark, root, "det_vent"))


def _tax_tables(spark, root):
    return _t(spark, root, "headers", "lines", "packs", "items", "resolutions")


def _tax_job(fn, spark, root, period, doc_type=INVOICE):
    t = _tax_tables(spark, root)
    return fn(t.headers, t.lines, t.packs, t.items, t.resolutions, _sel(doc_type, period))


def document_line_count(spark, root, period=DEFAULT_PERIOD) -> DataFrame:
    """Surviving lines per eligible invoice."""
    return _tax_job(taxes.document_line_count, spark, root, period)


def document_totals(spark, root, period=DEFAULT_PERIOD) -> DataFrame:
    """Gross, base, VAT, excise, discount and net per eligible invoice."""
    return _tax_job(taxes.document_totals, spark, root, period)


def document_tax_by_type(spark, root, period=DEFAULT_PERIOD) -> DataFrame:
    """Tax per eligible invoice and tax type."""
    return _tax_job(taxes.document_tax_by_type, spark, root, period)


def document_tax_by_rate(spark, root, period=DEFAULT_PERIOD) -> DataFrame:
    """Base and tax per eligible invoice, tax type and rate."""
    return _tax_job(taxes.document_tax_by_rate, spark, root, period)


def line_tax_by_type(spark, root, period=DEFAULT_PERIOD) -> DataFrame:
    """Tax per line counter and tax type of eligible invoices."""
    return _tax_job(taxes.line_tax_by_type, spark, root, period)


def line_tax_by_rate(spark, root, period=DEFAULT_PERIOD) -> DataFrame:
    """Base and tax per line counter, tax type and rate of eligible invoices."""
    return _tax_job(taxes.line_tax_by_rate, spark, root, period)


def daily_tax_by_rate(spark, root, period=DEFAULT_PERIOD) -> DataFrame:
    """Taxable base and VAT per store, day and VAT rate of eligible invoices."""
    t = _tax_tables(spark, root)
    return taxes.daily_tax_by_rate(t.headers, t.lines, t.packs, t.items, t.resolutions, *period)


# --- documents --------------------------------------------------------------------

_DOC_ROLES = ("headers", "lines", "payments", "returns", "buyers", "items", "packs", "resolutions")


def _doc_tables(spark, root) -> SalesTables:
    return _t(spark, root, *_DOC_ROLES).with_(lookups=_lookups(spark, root, "mae_bode"))


def document_headers(spark, root, period=DEFAULT_PERIOD) -> DataFrame:
    """Wide header rows of eligible invoices feeding every header section."""
    return docs.document_headers(_doc_tables(spark, root), _sel(INVOICE, period))


def _items(spark, root, period, doc_type=INVOICE) -> DataFrame:
    t = _doc_tables(spark, root)
    return docs.document_line_items(t, selection.eligible_documents(t.headers, t.resolutions, _sel(doc_type, period)))


def header_section(spark, root, period=DEFAULT_PERIOD) -> DataFrame:
    """``ENC`` block per eligible invoice."""
    return docs.header_section(document_headers(spark, root, period), document_line_count(spark, root, period))


def issuer_section(spark, root, period=DEFAULT_PERIOD) -> DataFrame:
    """``EMI`` block per eligible invoice."""
    return docs.issuer_section(document_headers(spark, root, period))


def buyer_section(spark, root, period=DEFAULT_PERIOD) -> DataFrame:
    """``ADQ`` block per eligible invoice."""
    return docs.buyer_section(document_headers(spark, root, period))


def totals_section(spark, root, period=DEFAULT_PERIOD, currency: str = "COP") -> DataFrame:
    """Printed totals per eligible invoice."""
    return docs.totals_section(document_totals(spark, root, period), currency)


def tax_section(spark, root, period=DEFAULT_PERIOD) -> DataFrame:
    """``TIM[]`` blocks per eligible invoice."""
    return docs.tax_section(docs.document_bodies(_items(spark, root, period)))


def item_section(spark, root, period=DEFAULT_PERIOD) -> DataFrame:
    """``ITE`` block per surviving line of eligible invoices."""
    return docs.item_section(_items(spark, root, period))


def ordered_items(spark, root, period=DEFAULT_PERIOD) -> DataFrame:
    """``ITE[]`` per eligible invoice in line order."""
    return docs.ordered_items(docs.document_bodies(_items(spark, root, period)))


def authorization_section(spark, root, period=DEFAULT_PERIOD, doc_type: int = CREDIT_NOTE) -> DataFrame:
    """``DRF``, ``NOT``, ``REF[]``, ``MEP[]`` and ``CTS`` per eligible document (credit notes by default)."""
    t = _doc_tables(spark, root)
    sel = _sel(doc_type, period)
    hdr = docs.document_headers(t, sel)
    el = selection.eligible_documents(t.headers, t.resolutions, sel)
    refs = references.origin_references(el, t.returns, t.headers)
    pays = references.payment_means(el, t.payments)
    return docs.authorization_section(hdr, refs, pays)


def assemble_documents(spark, root, period=DEFAULT_PERIOD, doc_type: int = INVOICE) -> DataFrame:
    """One nested document row per exportable eligible document."""
    return docs.assemble_documents(_doc_tables(spark, root), _sel(doc_type, period))


def document_xml(spark, root, period=DEFAULT_PERIOD, doc_type: int = INVOICE) -> DataFrame:
    """XML text of every exportable eligible document."""
    return exp.build_export(_doc_tables(spark, root), _sel(doc_type, period)).documents.drop("file_name")


def origin_references(spark, root, period=DEFAULT_PERIOD, doc_type: int = CREDIT_NOTE) -> DataFrame:
    """Original sales referenced by eligible documents (credit notes by default)."""
    t = _t(spark, root, "headers", "returns", "resolutions")
    el = selection.eligible_documents(t.headers, t.resolutions, _sel(doc_type, period))
    return references.origin_references(el, t.returns, t.headers)


def payment_means(spark, root, period=DEFAULT_PERIOD) -> DataFrame:
    """Payment entries of eligible invoices."""
    t = _t(spark, root, "headers", "payments", "resolutions")
    el = selection.eligible_documents(t.headers, t.resolutions, _sel(INVOICE, period))
    return references.payment_means(el, t.payments)


# --- export -------------------------------------------------------------------------

def document_manifest(spark, root, period=DEFAULT_PERIOD, doc_type: int = INVOICE) -> DataFrame:
    """File name per eligible document, with how many documents share it."""
    t = _t(spark, root, "headers", "resolutions")
    return exp.document_manifest(selection.eligible_documents(t.headers, t.resolutions, _sel(doc_type, period)))


def _logged(found: DataFrame, sel: Selection, log_dir: str) -> DataFrame:
    """Append ``found`` to the error log in ``log_dir``; returns this run's rows with their time."""
    at = dt.datetime.now(dt.timezone.utc)
    kept = found.checkpoint(eager=True)
    exp.append_error_log(exp.error_log_rows(kept, sel, logged_at=at), log_dir)
    return kept.withColumn("logged_at", F.lit(at))


def export_rejects(spark, root, period=DEFAULT_PERIOD, doc_type: int = INVOICE, log_dir: str | None = None) -> DataFrame:
    """Reasons why eligible documents cannot be exported, appended to the error log in ``log_dir``."""
    sel = _sel(doc_type, period)
    return _logged(exp.export_rejects(_doc_tables(spark, root), sel), sel, log_dir or run_dir(spark, "error_log")).drop("logged_at")


def export_error_log(spark, root, period=DEFAULT_PERIOD, doc_type: int = INVOICE, log_dir: str | None = None) -> DataFrame:
    """Every reason why an eligible document yields no XML, appended to the error log in ``log_dir``."""
    sel = _sel(doc_type, period)
    return _logged(exp.export_errors(_doc_tables(spark, root), sel), sel, log_dir or run_dir(spark, "error_log"))


def _export_job(spark, root, doc_type, period, job, out_dir, resume=False) -> DataFrame:
    return exp.run_export(_doc_tables(spark, root), _sel(doc_type, period), out_dir or run_dir(spark, job), resume=resume).manifest


def invoice_export(spark, root, period=DEFAULT_PERIOD, out_dir: str | None = None) -> DataFrame:
    """Export eligible invoices: one XML file each, manifest and error log."""
    return _export_job(spark, root, INVOICE, period, "invoice_export", out_dir)


def credit_note_export(spark, root, period=DEFAULT_PERIOD, out_dir: str | None = None) -> DataFrame:
    """Export eligible credit notes: one XML file each, manifest and error log."""
    return _export_job(spark, root, CREDIT_NOTE, period, "credit_note_export", out_dir)


def document_export_run(spark, root, period=DEFAULT_PERIOD, doc_type: int = INVOICE, out_dir: str | None = None) -> DataFrame:
    """An end-to-end export run; files that an earlier run left in ``out_dir`` are kept."""
    return _export_job(spark, root, doc_type, period, "document_export_run", out_dir, resume=True)


def document_file_sink(spark, root, period=DEFAULT_PERIOD, out_dir: str | None = None) -> DataFrame:
    """Write each exportable invoice's XML to its own file; returns the files written."""
    res = exp.build_export(_doc_tables(spark, root), _sel(INVOICE, period))
    return exp.write_documents(res.documents, out_dir or run_dir(spark, "document_file_sink"))


def export_status_merge(spark, root, period=DEFAULT_PERIOD, table_dir: str | None = None) -> DataFrame:
    """Merge a run's outcome per document into the status table in ``table_dir``."""
    t = _doc_tables(spark, root)
    sel = _sel(INVOICE, period)
    status = exp.run_status(exp.export_rejects(t, sel), selection.eligible_documents(t.headers, t.resolutions, sel))
    return exp.merge_status(spark, table_dir or run_dir(spark, "export_status"), status)


def export_reconciliation(spark, root, period=DEFAULT_PERIOD) -> DataFrame:
    """Selected tickets against exported tax documents per store, day and type."""
    return exp.export_reconciliation(_doc_tables(spark, root), *period)


def incremental_ticket_load(spark, root, cut: dt.datetime = DEFAULT_CUT, store_dir: str | None = None) -> DataFrame:
    """Load the tickets recorded up to ``cut``, then the later ones, and report what each day holds after either load."""
    headers, lines = (read_table(spark, root, n, normalize=False) for n in ("enc_vent", "det_vent"))
    early = F.col("fec_grab").isNull() | (F.col("fec_grab") <= F.lit(cut))
    store = incremental.TicketStore(spark, store_dir or run_dir(spark, "ticket_store"))
    return incremental.incremental_load(store, (headers.where(early), lines), (headers.where(~early), lines.limit(0)))


def ingest_sales_tables(spark, root, out_dir: str | None = None) -> DataFrame:
    """Typed ingest of the raw tables with quarantine; counts per table."""
    return ingest_tables(spark, root, out_dir or run_dir(spark, "ingest"))


# --- inventory and catalog -------------------------------------------------------

def stock_year_to_date(spark, root, as_of=DEFAULT_AS_OF, company: str = inv.DEFAULT_COMPANY) -> DataFrame:
    """Ledger balance per store and item for the year to ``as_of``."""
    return inv.stock_year_to_date(read_table(spark, root, "inv_sald"), as_of, company)


def daily_net_sales(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Net units sold per store and barcode on ``as_of``."""
    t = _t(spark, root, "headers", "lines")
    return inv.daily_net_sales(t.headers, t.lines, as_of)


def open_order_quantity(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Units held by open orders per store and barcode on ``as_of``."""
    t = _t(spark, root, "orders", "order_lines")
    return inv.open_order_quantity(t.orders, t.order_lines, as_of)


def family_sales(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Today's sales per barcode with its pack family's total."""
    t = _t(spark, root, "headers", "lines", "packs")
    return inv.family_sales(t.headers, t.lines, t.packs, as_of)


def family_orders(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Open orders per barcode with its pack family's total."""
    t = _t(spark, root, "orders", "order_lines", "packs")
    return inv.family_orders(t.orders, t.order_lines, t.packs, as_of)


def _net(spark, root, as_of, company):
    t = _t(spark, root, "assortment", "packs", "ledger", "headers", "lines", "orders", "order_lines")
    return inv.net_stock(t.assortment, t.packs, inv.stock_year_to_date(t.ledger, as_of, company),
                         inv.family_sales(t.headers, t.lines, t.packs, as_of),
                         inv.family_orders(t.orders, t.order_lines, t.packs, as_of))


def net_stock(spark, root, as_of=DEFAULT_AS_OF, company: str = inv.DEFAULT_COMPANY) -> DataFrame:
    """Stock per store and assortment barcode net of today's sales and open orders."""
    return _net(spark, root, as_of, company).select("bod_codi", "cod_barr", "net")


def publishable_quantity(spark, root, as_of=DEFAULT_AS_OF, company: str = inv.DEFAULT_COMPANY,
                         avail_pct=None) -> DataFrame:
    """Whole units to publish per store and barcode."""
    return inv.publishable_quantity(_net(spark, root, as_of, company), avail_pct).select(
        "bod_codi", "cod_barr", "quantity")


def negative_stock_items(spark, root, as_of=DEFAULT_AS_OF, company: str = inv.DEFAULT_COMPANY,
                         avail_pct=None) -> DataFrame:
    """Store barcodes whose publishable quantity is negative."""
    return inv.negative_stock_items(inv.publishable_quantity(_net(spark, root, as_of, company), avail_pct))


def sellable_items(spark, root) -> DataFrame:
    """Assortment rows that may appear in the catalog."""
    t = _t(spark, root, "assortment", "packs", "items")
    return cat_ops.sellable_items(t.assortment, t.packs, t.items)


def catalog_attributes(spark, root) -> DataFrame:
    """Descriptive catalog columns per sellable store barcode."""
    t = _t(spark, root, "assortment", "packs", "items")
    sell = cat_ops.sellable_items(t.assortment, t.packs, t.items)
    return cat_ops.catalog_attributes(sell, t.assortment, t.packs, t.items).drop("pack_unit")


def parent_price(spark, root) -> DataFrame:
    """Base price per store barcode."""
    t = _t(spark, root, "assortment", "packs")
    return pricing.parent_price(t.assortment, t.packs)


def list_price(spark, root, markup_pct=None) -> DataFrame:
    """Computed list price per sellable store barcode."""
    t = _t(spark, root, "assortment", "packs", "items")
    sell = cat_ops.sellable_items(t.assortment, t.packs, t.items)
    return pricing.list_price(sell, t.assortment, t.packs, t.items, markup_pct)


def markup_cascade(spark, root) -> DataFrame:
    """Markup percentage per store barcode from the rule tables (none given: 0)."""
    t = _t(spark, root, "assortment", "packs")
    return pricing.markup_cascade(t.assortment, t.packs)


def item_cost(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Unit cost per store barcode from period cost, tariff or master cost, times the pack factor."""
    t, costs = _t(spark, root, "assortment", "packs", "items"), _lookups(spark, root, "mae_cosp", "mae_tari")
    return pricing.item_cost(t.assortment, t.packs, t.items, as_of, inv.DEFAULT_COMPANY, costs["mae_cosp"], costs["mae_tari"])


def quantity_prices(spark, root) -> DataFrame:
    """Price at quantity 1 and at the tier quantity per sellable store barcode."""
    t = _t(spark, root, "assortment", "packs", "items")
    sell = cat_ops.sellable_items(t.assortment, t.packs, t.items)
    prices = pricing.list_price(sell, t.assortment, t.packs, t.items)
    return pricing.quantity_prices(t.assortment.join(sell.select("bod_codi", "cod_barr"),
                                                     ["bod_codi", "cod_barr"], "left_semi"), prices)


_CATALOG_ROLES = ("assortment", "packs", "items", "ledger", "headers", "lines", "orders", "order_lines")


def _catalog_tables(spark, root) -> SalesTables:
    return _t(spark, root, *_CATALOG_ROLES).with_(lookups=_lookups(spark, root, "mae_nits", "mae_cosp", "mae_tari"))


def catalog_build(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    """All stores' 19-field catalog rows."""
    return feed.catalog_build(_catalog_tables(spark, root), as_of)


def catalog_changes(spark, root, dates=DEFAULT_CHANGES, company: str = inv.DEFAULT_COMPANY, avail_pct=None) -> DataFrame:
    """Sellable store barcodes whose publishable quantity or cost changed between two dates."""
    return changes.catalog_changes(_catalog_tables(spark, root), *dates, company, avail_pct)


def catalog_records(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Finished catalog rows per store and barcode."""
    return catalog_build(spark, root, as_of)


def catalog_feed(spark, root, as_of=DEFAULT_AS_OF, stores=None) -> DataFrame:
    """Per-store JSON feed fragments; every store of the assortment is requested."""
    t = _catalog_tables(spark, root)
    req = stores if stores is not None else t.assortment.select("bod_codi").distinct()
    return feed.catalog_feed(feed.catalog_build(t, as_of), req)


def catalog_feed_write(spark, root, as_of=DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Write one feed file per store, in place of an earlier one in ``out_dir``; returns the files there."""
    out = out_dir or run_dir(spark, "catalog_feed")
    feed.write_catalog_feed(catalog_feed(spark, root, as_of), out)
    return list_files(spark, out)


# --- reports -----------------------------------------------------------------------

def store_daily_sales(spark, root) -> DataFrame:
    """Posted invoices, notes and net amount per store and day."""
    t = _t(spark, root, "headers", "lines")
    return reports.store_daily_sales(t.headers, t.lines)


def top_items_by_store(spark, root, period=DEFAULT_PERIOD, k: int = 10) -> DataFrame:
    """The k best-selling barcodes per store over the period."""
    t = _t(spark, root, "headers", "lines")
    return reports.top_items_by_store(t.headers, t.lines, period[0], period[1], k)


def buyer_purchase_summary(spark, root) -> DataFrame:
    """Purchases per buyer card."""
    t = _t(spark, root, "headers", "lines")
    return reports.buyer_purchase_summary(t.headers, t.lines)


def payment_mix_by_store(spark, root) -> DataFrame:
    """Payment rows and amounts per store, month and method."""
    t = _t(spark, root, "headers", "payments")
    return reports.payment_mix_by_store(t.headers, t.payments)


def invoice_number_gaps(spark, root) -> DataFrame:
    """Invoice numbers missing from each resolution's sequence, as runs."""
    return reports.invoice_number_gaps(read_table(spark, root, "enc_vent", normalize=False))


def excess_returns(spark, root) -> DataFrame:
    """Sold items of which credit notes returned more than the original invoice sold."""
    return reports.excess_returns(*(read_table(spark, root, n, normalize=False) for n in ("cam_merc", "enc_vent", "det_vent")))


def items_bought_together(spark, root, period=DEFAULT_PERIOD, min_together: int = 5) -> DataFrame:
    """Item pairs that customers buy on the same invoice, with their lift."""
    t = _t(spark, root, "headers", "lines", "packs", "items")
    return reports.items_bought_together(t.headers, t.lines, t.packs, t.items, *period, min_together)


def late_recorded_tickets(spark, root, max_delay_hours: int = 24) -> DataFrame:
    """Tickets recorded more than the delay after their operating day."""
    return reports.late_recorded_tickets(read_table(spark, root, "enc_vent"), max_delay_hours)


def approx_distinct_buyers(spark, root) -> DataFrame:
    """Approximate distinct buyers per store and month."""
    return reports.approx_distinct_buyers(read_table(spark, root, "enc_vent"))


def approx_basket_quantiles(spark, root) -> DataFrame:
    """Approximate median and 95th percentile of lines per invoice, per store."""
    t = _t(spark, root, "headers", "lines")
    return reports.approx_basket_quantiles(t.headers, t.lines)


def line_integrity_audit(spark, root) -> DataFrame:
    """Line rows with repeated numbers, no header, unknown items or no quantity."""
    t = _t(spark, root, "headers", "lines", "packs", "items")
    return reports.line_integrity_audit(t.headers, t.lines, t.packs, t.items)


# --- streaming ---------------------------------------------------------------------

def streaming_daily_net_sales(spark, root) -> DataFrame:
    """Stream the header and line files of ``root`` into daily net units per store and barcode."""
    from tendero.streaming.sales import DailyNetSales, run_stream
    state = run_dir(spark, "streaming_daily_net_sales")
    job = DailyNetSales(spark, state)
    run_stream(spark, root, state, job)
    return job.result()


def streaming_store_totals(spark, root) -> DataFrame:
    """Stream the header and line files of ``root`` into posted sales per store and day."""
    from tendero.streaming.sales import StoreTotals, run_stream
    state = run_dir(spark, "streaming_store_totals")
    job = StoreTotals(spark, state)
    run_stream(spark, root, state, job)
    return job.result()


def streaming_document_export(spark, root, period=DEFAULT_PERIOD, doc_type: int = INVOICE,
                              out_dir: str | None = None) -> DataFrame:
    """Stream the header and line files of ``root`` into one XML file per eligible ticket.

    The files available now are read, then the period's last day is closed,
    which exports its tickets.  Returns the manifest of finished tickets.
    """
    from tendero.streaming.export import DocumentExportStream, run_export_stream
    job = DocumentExportStream(spark, lambda: _doc_tables(spark, root), _sel(doc_type, period),
                               out_dir or run_dir(spark, "streaming_document_export"))
    run_export_stream(spark, root, job)
    job.close(period[1])
    return job.manifest()


__all__ = [n for n in dir() if not n.startswith("_") and n not in {
    "annotations", "dt", "DataFrame", "SparkSession", "F", "CREDIT_NOTE", "DOC_KEY", "INVOICE", "cat_ops", "changes", "incremental",
    "inv", "ln", "parties", "pricing", "references", "reports", "selection", "taxes", "Selection", "docs",
    "exp", "feed", "run_dir", "list_files", "SalesTables", "ingest_tables", "read_table"}]
