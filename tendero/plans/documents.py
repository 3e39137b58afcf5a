"""Electronic invoice and credit note documents as nested rows and XML.

A document is one row whose struct fields are named after the wire tags.
Its header blocks are projections of one wide header row.  Its line blocks
come from one grouped pass: the lines of a document are summed by VAT rate
and collected, so they move through the cluster once.  They move as the few
values that are printed; their blocks, many times as large, are put together
last, when the document is whole.  What keeps a document from being exported
is found in the same pass.  ``document_xml`` serializes the rows with Spark's
``to_xml``; nothing is collected to the driver.

A NULL field is omitted from the XML; fields that are always printed use an
empty string instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tendero.functions.codes import (BUYER_FISCAL_RESPONSIBILITY, CREDIT_NOTE_TEXTS,
                                     DISCOUNT_REASON, INVOICE_TEXTS, NOTE_TEXT, TAX_CODES,
                                     UBL_VERSION, UNCLASSIFIED_ITEM_SCHEME, XML_PROLOG,
                                     XSD_NAMESPACE, XSI_NAMESPACE, lookup)
from tendero.functions.dates import add_months_month_end
from tendero.functions.joins import broadcast_if_bounded, skew_join
from tendero.functions.keys import CREDIT_NOTE, DOC_KEY, INVOICE
from tendero.functions.numeric import money_text, total
from tendero.functions.tasks import dealt, tasks_for
from tendero.functions.text import cat, digit_run
from tendero.operators.lines import amount_and_rate, discount_columns, lines_of, net_value_columns, resolve_line_items
from tendero.operators.parties import Issuer, buyer_identity_columns, buyer_name_columns, issuer_columns, with_geography
from tendero.operators.references import origin_references, payment_means
from tendero.operators.selection import RESOLUTION_VALIDITY_MONTHS, Selection, eligible_documents, with_terms
from tendero.operators.taxes import VAT, amount_sums, summed, total_columns, with_taxes
from tendero.sources.bundle import SalesTables


@dataclass(frozen=True)
class DocumentOptions:
    """Settings of a document build that do not come from the sales tables.

    ``currency`` is printed for stores whose currency the table ``mae_bode`` doesn't give;
    ``unit_codes`` maps stored unit codes to authority unit codes (the
    stored code is printed when absent); ``method_map`` maps payment methods.
    """

    issuer: Issuer = Issuer()
    currency: str = "COP"
    unit_codes: dict | None = None
    method_map: dict | None = None


def _s(c: Column) -> Column:
    return c.cast("string")


def _by_type(doc_type_col: Column, invoice, note) -> Column:
    return F.when(doc_type_col == INVOICE, F.lit(invoice)).when(doc_type_col == CREDIT_NOTE, F.lit(note))


# --- header row -------------------------------------------------------------

#: Characters that XML 1.0 forbids; one of them in a text would stop a whole export.
FORBIDDEN = r"[\x00-\x08\x0B\x0C\x0E-\x1F\uFFFE\uFFFF]"


def _has_forbidden(columns: list[str]) -> Column:
    return F.concat_ws(" ", *columns).rlike(FORBIDDEN)


def _texts(df: DataFrame) -> list[str]:
    return [c for c, kind in df.dtypes if kind == "string"]


def _with_currency(rows: DataFrame, t: SalesTables, opts: DocumentOptions) -> DataFrame:
    """Add the store's currency, and whether the store table knows the store."""
    stores = t.lookup("mae_bode")
    if stores is None:
        return rows.withColumns({"currency": F.lit(opts.currency), "_store": F.lit(True)})
    known = stores.groupBy("bod_codi").agg(F.max("cod_mone_dian").alias("currency"), F.lit(True).alias("_store"))
    return rows.join(broadcast_if_bounded(known), "bod_codi", "left").withColumn("currency", F.coalesce("currency", F.lit(opts.currency)))


def _buyer_cards(t: SalesTables) -> DataFrame:
    """One record for each card, printable, with how many there are and whether one holds a forbidden character."""
    b = t.buyers
    one = b.withColumn("_bad", _has_forbidden(_texts(b))).groupBy("cod_tarj").agg(
        F.count(F.lit(1)).alias("_records"), F.max("_bad").alias("_bad_buyer"),
        F.min(F.struct(*[c for c in b.columns if c != "cod_tarj"])).alias("_record"))
    cards = one.select("cod_tarj", "_records", "_bad_buyer", "_record.*")
    named = cards.withColumns({**buyer_identity_columns(), **buyer_name_columns()})
    return with_geography(named, t.lookup("mae_pais"), t.lookup("mae_muni"), t.lookup("mae_ciud")).withColumnRenamed("cod_tarj", "cod_clte")


def _header_rows(t: SalesTables, sel: Selection, opts: DocumentOptions, eligible: DataFrame | None) -> DataFrame:
    """Every eligible header row with terms, buyer, issuer and currency; NULL where a table doesn't know them."""
    el = eligible if eligible is not None else eligible_documents(t.headers, t.resolutions, sel)
    rows = with_terms(el.withColumn("_bad_header", _has_forbidden(_texts(el))), t.lookup("tip_vent"))
    return _with_currency(skew_join(rows, _buyer_cards(t), ["cod_clte"], "left"), t, opts).withColumns(issuer_columns(opts.issuer))


def document_headers(t: SalesTables, sel: Selection, opts: DocumentOptions = DocumentOptions(),
                     eligible: DataFrame | None = None) -> DataFrame:
    """One wide row per eligible document row with ticket, terms, resolution,
    buyer, issuer and currency; unknown sale types and buyers drop out.

    Repeated keys stay repeated here; the export rejects them.  ``eligible``
    passes already computed eligible rows.
    """
    rows = _header_rows(t, sel, opts, eligible).where("_records is not null and vta_tipo is not null")
    return rows.drop(*[c for c in rows.columns if c.startswith("_")])


# --- header sections ----------------------------------------------------------

def header_section(headers: DataFrame, counts: DataFrame) -> DataFrame:
    """``ENC``: number, type codes, dates, time, currency and line count."""
    return headers.join(counts.select(*DOC_KEY, "line_count"), DOC_KEY, "inner").select(*DOC_KEY, _header_struct().alias("ENC"))


def _header_struct() -> Column:
    e = F.col("eve_codi")
    inv, note = INVOICE_TEXTS, CREDIT_NOTE_TEXTS
    return F.struct(
        _by_type(e, inv[0], note[0]).alias("ENC_1"),
        digit_run(F.col("issuer_emp_nit"), 1).alias("ENC_2"),
        F.col("cod_clte").alias("ENC_3"),
        F.lit(UBL_VERSION).alias("ENC_4"),
        _by_type(e, inv[1], note[1]).alias("ENC_5"),
        F.when(e == INVOICE, cat("pre_reso", _s(F.col("tkt_nmro"))))
         .when(e == CREDIT_NOTE, _s(F.col("tkt_nmro"))).alias("ENC_6"),
        _s(F.col("fec_oper")).alias("ENC_7"),
        F.concat(F.col("tkt_hora"), F.lit(":00-05:00")).alias("ENC_8"),
        _by_type(e, inv[2], note[2]).alias("ENC_9"),
        F.col("currency").alias("ENC_10"),
        _s(F.col("line_count")).alias("ENC_15"),
        _s(F.col("fec_venc")).alias("ENC_16"),
        F.lit("1").alias("ENC_20"),
        _by_type(e, inv[3], note[3]).alias("ENC_21"),
    )


def issuer_section(headers: DataFrame) -> DataFrame:
    """``EMI``: issuer with tax id split from its check digit, and TAC, DFE, ICC, CDE, GTE."""
    return headers.select(*DOC_KEY, _issuer_struct().alias("EMI"))


def _issuer_struct() -> Column:
    def i(k):
        return F.col(f"issuer_{k}")
    e = F.col("eve_codi")
    return F.struct(
        F.lit("1").alias("EMI_1"),
        digit_run(i("emp_nit"), 1).alias("EMI_2"),
        i("tip_doc_dian").alias("EMI_3"),
        i("dian_regimen").alias("EMI_4"),
        i("nom_come").alias("EMI_6"),
        i("nom_come").alias("EMI_7"),
        i("emp_dire").alias("EMI_10"),
        i("department_code").alias("EMI_11"),
        i("emp_ciud").alias("EMI_13"),
        i("mun_codi").alias("EMI_14"),
        i("pai_codi").alias("EMI_15"),
        i("department_name").alias("EMI_19"),
        i("country_name").alias("EMI_21"),
        digit_run(i("emp_nit"), 2).alias("EMI_22"),
        i("mun_codi").alias("EMI_23"),
        i("nom_come").alias("EMI_24"),
        i("act_econ").alias("EMI_25"),
        F.struct(i("dian_contribuyente").alias("TAC_1")).alias("TAC"),
        F.struct(i("mun_codi").alias("DFE_1"), i("department_code").alias("DFE_2"),
                 i("pai_codi").alias("DFE_3"), i("mun_codi").alias("DFE_4"),
                 i("country_name").alias("DFE_5"), i("department_name").alias("DFE_6"),
                 i("emp_ciud").alias("DFE_7")).alias("DFE"),
        F.struct(i("matricula_merc").alias("ICC_1"),
                 F.when(e == INVOICE, F.col("pre_reso")).alias("ICC_9")).alias("ICC"),
        F.struct(F.lit("1").alias("CDE_1"), i("nit_desc").alias("CDE_2"),
                 i("nit_tele").alias("CDE_3"), i("dir_email").alias("CDE_4")).alias("CDE"),
        F.struct(i("dian_cod_resp_fiscal").alias("GTE_1"),
                 i("dian_nom_resp_fiscal").alias("GTE_2")).alias("GTE"),
    )


def _buyer_struct() -> Column:
    c = F.col
    idt = _s(c("id_type_code"))
    return F.struct(
        _s(c("person_code")).alias("ADQ_1"),
        c("buyer_id").alias("ADQ_2"),
        idt.alias("ADQ_3"),
        F.lit(BUYER_FISCAL_RESPONSIBILITY).alias("ADQ_4"),
        c("buyer_id").alias("ADQ_5"),
        c("display_name").alias("ADQ_6"),
        c("display_name").alias("ADQ_7"),
        c("given_names").alias("ADQ_8"),
        c("family_names").alias("ADQ_9"),
        c("direccion").alias("ADQ_10"),
        c("department_code").alias("ADQ_11"),
        c("municipality_name").alias("ADQ_13"),
        c("municipality_code").alias("ADQ_14"),
        c("country_code").alias("ADQ_15"),
        c("department_name").alias("ADQ_19"),
        c("country_name").alias("ADQ_21"),
        c("div_nit").alias("ADQ_22"),
        c("municipality_code").alias("ADQ_23"),
        c("buyer_id").alias("ADQ_24"),
        idt.alias("ADQ_25"),
        c("div_nit").alias("ADQ_26"),
        F.struct(F.lit(BUYER_FISCAL_RESPONSIBILITY).alias("TCR_1")).alias("TCR"),
        F.struct(c("display_name").alias("ILA_1"), c("buyer_id").alias("ILA_2"),
                 idt.alias("ILA_3"), c("div_nit").alias("ILA_4")).alias("ILA"),
        F.struct(c("country_code").alias("DFA_1"), c("department_code").alias("DFA_2"),
                 c("municipality_code").alias("DFA_3"), c("municipality_code").alias("DFA_4"),
                 c("country_name").alias("DFA_5"), c("department_name").alias("DFA_6"),
                 c("municipality_name").alias("DFA_7")).alias("DFA"),
        F.struct(F.lit("1").alias("CDA_1"), c("display_name").alias("CDA_2"),
                 c("telefono").alias("CDA_3"), c("fac_elec_email").alias("CDA_4")).alias("CDA"),
        F.struct(F.lit("01").alias("GTA_1"), F.lit("IVA").alias("GTA_2")).alias("GTA"),
    )


def buyer_section(headers: DataFrame) -> DataFrame:
    """``ADQ``: buyer identity, names, address, geography and TCR, ILA, DFA, CDA, GTA."""
    return headers.select(*DOC_KEY, _buyer_struct().alias("ADQ"))


def _resolution_struct() -> Column:
    e = F.col("eve_codi")
    inv = e == INVOICE
    return F.struct(
        F.when(inv, F.col("nro_reso")).alias("DRF_1"),
        F.when(inv, _s(F.col("fec_reso"))).alias("DRF_2"),
        F.when(inv, _s(add_months_month_end(F.col("fec_reso"), RESOLUTION_VALIDITY_MONTHS))).alias("DRF_3"),
        F.when(inv, F.col("pre_reso")).alias("DRF_4"),
        _s(F.col("nro_inic")).alias("DRF_5"),
        _s(F.col("nro_fina")).alias("DRF_6"),
    )


def authorization_section(headers: DataFrame, references: DataFrame, payments: DataFrame) -> DataFrame:
    """``DRF``, ``NOT``, ``REF[]``, ``MEP[]`` and ``CTS`` of each document.

    References are ordered by number and date, payments by method code.
    """
    return _with_entries(headers, references, payments).select(*DOC_KEY, *_authorization_columns())


def _with_entries(headers: DataFrame, references: DataFrame, payments: DataFrame) -> DataFrame:
    """``headers`` with each document's reference and payment entries."""
    ref = F.struct(F.col("origin_number").alias("_n"), _s(F.col("origin_date")).alias("_d"),
                   F.struct(F.lit("IV").alias("REF_1"), F.col("origin_number").alias("REF_2"),
                            _s(F.col("origin_date")).alias("REF_3"),
                            F.coalesce(F.col("ref_code"), F.lit("")).alias("REF_4")).alias("REF"))
    refs = (references.groupBy(*DOC_KEY).agg(F.array_sort(F.collect_list(ref)).alias("_r"))
            .select(*DOC_KEY, F.transform("_r", lambda x: x["REF"]).alias("REF")))
    mep = F.struct(F.col("method_code").alias("_m"),
                   F.struct(F.col("method_code").alias("MEP_1"), _s(F.col("terms_code")).alias("MEP_2"),
                            _s(F.col("due_date")).alias("MEP_3")).alias("MEP"))
    meps = (payments.groupBy(*DOC_KEY).agg(F.array_sort(F.collect_list(mep)).alias("_m"))
            .select(*DOC_KEY, F.transform("_m", lambda x: x["MEP"]).alias("MEP")))
    empty_ref = F.array().cast("array<struct<REF_1:string,REF_2:string,REF_3:string,REF_4:string>>")
    empty_mep = F.array().cast("array<struct<MEP_1:string,MEP_2:string,MEP_3:string>>")
    return (headers.join(refs, DOC_KEY, "left").join(meps, DOC_KEY, "left")
                   .withColumns({"REF": F.coalesce("REF", empty_ref), "MEP": F.coalesce("MEP", empty_mep)}))


def _authorization_columns() -> list[Column]:
    return [_resolution_struct().alias("DRF"), F.struct(F.lit(NOTE_TEXT).alias("NOT_1")).alias("NOT"), F.col("REF"), F.col("MEP"),
            F.struct(F.coalesce(F.col("issuer_fe_version"), F.lit("")).alias("CTS_1")).alias("CTS")]


# --- line sections ------------------------------------------------------------

def totals_section(doc_totals: DataFrame, currency: str | Column = "COP") -> DataFrame:
    """Printed totals per document: two-decimal text paired with the currency."""
    cur = currency if isinstance(currency, Column) else F.lit(currency)
    return doc_totals.select(
        *DOC_KEY, money_text(F.col("net")).alias("tot_1"), money_text(F.col("base")).alias("tot_3"),
        money_text(F.col("gross")).alias("tot_5"), money_text(F.col("gross")).alias("tot_7"),
        F.lit("0.00").alias("tot_11"), F.lit("0.00").alias("tot_13"), cur.alias("currency"))


def _totals_block() -> Column:
    """``TOT`` of a document's totals, each amount with its currency."""
    net, base, gross = (money_text(F.col(c)) for c in ("net", "base", "gross"))
    amounts = {1: net, 3: base, 5: gross, 7: gross, 11: F.lit("0.00"), 13: F.lit("0.00")}
    return F.struct(*[c for i, amount in amounts.items() for c in (amount.alias(f"TOT_{i}"), F.col("currency").alias(f"TOT_{i + 1}"))])


def _trim_zeros(c: Column) -> Column:
    """Decimal as text without trailing fractional zeros: 472.000 -> 472, 0.500 -> 0.5."""
    return F.regexp_replace(F.regexp_replace(_s(c), r"(\.\d*?)0+$", "$1"), r"\.$", "")


def document_line_items(t: SalesTables, keys: DataFrame, opts: DocumentOptions = DocumentOptions()) -> DataFrame:
    """All lines of the documents in ``keys``, with what is printed of them as far as their item is known.

    Known lines have a gapless ``line_no`` in the order of ``line_renumber``
    and the values of their block as ``item`` (see ``_item_block``).  Taxes
    are summed per line counter, so lines sharing a counter each show the
    combined amounts.  On other lines both are NULL, and so are the columns
    that enter sums.
    """
    resolved = resolve_line_items(t.lines, t.packs, t.items, t.lookup("mae_unid"), keep_unknown=True)
    found = lines_of(keys, resolved, tasks_for(t.lines))
    known = F.col("item_code").isNotNull()
    money = ["val_vent", "val_dcto", "ipo_valo", "can_arti", "iva_porc", "val_unit"]
    lines = _with_currency(found.withColumns({c: F.when(known, F.col(c)) for c in money}).withColumn("_known", known), t, opts)

    # All windows start with the document, so they share its shuffle.
    document = Window.partitionBy(*DOC_KEY, "_known")
    order = [F.col(c).asc_nulls_first() for c in ("tkt_cons", "cod_barr", "val_vent", "can_arti")]
    counter = Window.partitionBy(*DOC_KEY, "_known", "tkt_cons")
    rate = Window.partitionBy(*DOC_KEY, "_known", "tkt_cons", "iva_porc")
    taxed = with_taxes(lines.withColumns({
        "line_no": F.when(known, F.row_number().over(document.orderBy(*order))),
        "amount": F.sum(amount_and_rate()[0]).over(rate)}))
    rated = taxed.withColumn("_rates", F.array_sort(F.collect_set(F.when(F.col("iva_porc").isNotNull(), _rate_values())).over(counter)))

    unit = lookup(opts.unit_codes, "unit_code") if opts.unit_codes else (
        F.col("uni_codi_dian") if "uni_codi_dian" in rated.columns else F.col("unit_code"))
    values = {**net_value_columns(), **discount_columns()}
    item = F.struct("can_arti", "val_vent", "item_code", "description", "pum_cant", unit.alias("unit"), F.col("_rates").alias("rates"),
                    *[v.alias(k) for k, v in values.items()])
    return rated.select(
        *DOC_KEY, "_known", "line_no", *money, "currency", F.when(known, item).alias("item"),
        (known & _has_forbidden(["item_code", "description", "unit_code"])).alias("_bad_line"))


def _rate_values() -> Column:
    """A VAT rate with the tax and the base of its lines, exact, in the order of rates."""
    return F.struct(F.col("iva_porc").alias("rate"), total(F.col("vat"), F.col("vat_rest")).alias("vat"),
                    total(F.col("base"), F.col("base_rest")).alias("base"))


def _item_block(line_no: Column, item: Column, cur: Column) -> Column:
    """``ITE`` of a line: values, item code, nested ``TII``/``IIM`` taxes, ``IAE`` and optional ``IDE``.

    ``IIM`` swaps tax and base relative to ``IMP``.
    """
    rates, value = item["rates"], lambda k: money_text(item[k])
    paid = F.aggregate(rates, F.lit(None).cast("decimal(38,16)"), lambda paid, e: F.coalesce(
        (paid + e["vat"]).cast("decimal(38,16)"), paid, e["vat"]))
    iim = lambda e: F.struct(
        F.lit(TAX_CODES[VAT]).alias("IIM_1"), money_text(e["vat"]).alias("IIM_2"), cur.alias("IIM_3"),
        money_text(e["base"]).alias("IIM_4"), cur.alias("IIM_5"), money_text(e["rate"]).alias("IIM_6"))
    tii = F.struct(money_text(paid).alias("TII_1"), cur.alias("TII_2"), F.lit("false").alias("TII_3"),
                   F.transform(rates, iim).alias("IIM"))
    ide = F.when(item["discount"].isNotNull(), F.struct(
        F.lit("false").alias("IDE_1"), value("discount").alias("IDE_2"), cur.alias("IDE_3"),
        F.lit(DISCOUNT_REASON).alias("IDE_5"), value("ratio").alias("IDE_6"),
        value("pre_discount_base").alias("IDE_7"), cur.alias("IDE_8"),
        F.lit("1").alias("IDE_10")))
    return F.struct(
        _s(line_no).alias("ITE_1"),
        value("can_arti").alias("ITE_3"),
        item["unit"].alias("ITE_4"),
        value("net").alias("ITE_5"), cur.alias("ITE_6"),
        value("net_unit").alias("ITE_7"), cur.alias("ITE_8"),
        item["goods_class"].alias("ITE_10"),
        item["description"].alias("ITE_11"),
        _trim_zeros(item["pum_cant"]).alias("ITE_15"),
        item["item_code"].alias("ITE_18"),
        value("val_vent").alias("ITE_19"), cur.alias("ITE_20"),
        value("val_vent").alias("ITE_21"), cur.alias("ITE_22"),
        value("can_arti").alias("ITE_27"),
        item["unit"].alias("ITE_28"),
        F.when(F.size(rates) > 0, F.array(tii)).otherwise(F.array()).alias("TII"),
        F.struct(item["item_code"].alias("IAE_1"), F.lit(UNCLASSIFIED_ITEM_SCHEME).alias("IAE_2")).alias("IAE"),
        ide.alias("IDE"),
    )


def item_section(items: DataFrame) -> DataFrame:
    """``ITE`` per line of known items."""
    return items.where("_known").select(*DOC_KEY, "line_no", _item_block(F.col("line_no"), F.col("item"), F.col("currency")).alias("ITE"))


def document_bodies(items: DataFrame) -> DataFrame:
    """Everything a document has from its lines, one row each: line counts, totals, ``rates`` and ``items``.

    Lines are summed and collected by VAT rate, and the few rates of a
    document then put together; both groupings use one shuffle by document.
    ``_totals_block``, ``_tax_blocks`` and ``_item_blocks`` print the values.
    """
    zero = F.col("can_arti").isNull() | (F.col("can_arti") == 0)
    by_rate = with_taxes(items.groupBy(*DOC_KEY, "iva_porc").agg(
        *amount_sums(), F.first("currency").alias("currency"), F.count_if("_known").alias("known"),
        F.count_if(F.col("_known") & zero).alias("zero"), F.max("_bad_line").alias("bad"),
        F.collect_list(F.when(F.col("_known"), F.struct("line_no", "item"))).alias("items")))
    return by_rate.groupBy(*DOC_KEY).agg(
        *[c.alias(k) for k, c in total_columns().items()], summed("vat").alias("paid"), F.first("currency").alias("currency"),
        F.sum("lines").alias("all_lines"), F.sum("known").alias("line_count"), F.sum("zero").alias("zero_lines"), F.max("bad").alias("_bad_lines"),
        F.array_sort(F.collect_list(F.when(F.col("iva_porc").isNotNull(), _rate_values()))).alias("rates"),
        F.array_sort(F.flatten(F.collect_list("items"))).alias("items"))


def _tax_blocks() -> Column:
    """``TIM[]`` of a document: one block per tax type with one ``IMP`` per rate, by rate."""
    cur = F.col("currency")
    imp = lambda e: F.struct(
        F.lit(TAX_CODES[VAT]).alias("IMP_1"), money_text(e["base"]).alias("IMP_2"), cur.alias("IMP_3"),
        money_text(e["vat"]).alias("IMP_4"), cur.alias("IMP_5"), money_text(e["rate"]).alias("IMP_6"))
    tim = F.struct(F.lit("false").alias("TIM_1"), money_text(F.col("paid")).alias("TIM_2"), cur.alias("TIM_3"),
                   F.transform("rates", imp).alias("IMP"))
    return F.when(F.size("rates") > 0, F.array(tim)).otherwise(F.array())


def _item_blocks() -> Column:
    """``ITE[]`` of a document in line-number order."""
    return F.transform("items", lambda x: _item_block(x["line_no"], x["item"], F.col("currency")))


def tax_section(bodies: DataFrame) -> DataFrame:
    """``TIM[]`` per document with a VAT rate."""
    return bodies.where(F.size("rates") > 0).select(*DOC_KEY, _tax_blocks().alias("TIM"))


def ordered_items(bodies: DataFrame) -> DataFrame:
    """``ITE[]`` per document in line-number order."""
    return bodies.where("line_count > 0").select(*DOC_KEY, _item_blocks().alias("ITE"))


# --- assembly -----------------------------------------------------------------

def document_rows(t: SalesTables, sel: Selection, opts: DocumentOptions = DocumentOptions(),
                  eligible: DataFrame | None = None) -> DataFrame:
    """One row per eligible document key: ``fec_oper``, ``reasons`` against its export, and the nested ``document``.

    The reasons are: the key has several header rows (``duplicate_key``); the
    buyer's card is unknown (``unknown_buyer``) or registered more than once
    (``repeated_buyer``); no line's item is known (``no_lines``) or only some
    are (``lost_lines``); a quantity is 0 or missing (``zero_quantity``); the
    sale type has no terms (``unknown_sale_type``); the store is not in the
    lookup ``mae_bode``, if given (``unknown_store``); no line has a VAT rate
    (``no_tax``); a text holds a character that XML forbids
    (``invalid_character``).
    """
    el = eligible if eligible is not None else eligible_documents(t.headers, t.resolutions, sel)
    every = Window.partitionBy(*DOC_KEY)
    flags = {"_rows": F.count(F.lit(1)).over(every), "_unknown": F.max(F.col("_records").isNull()).over(every),
             "_repeated": F.max(F.col("_records") > 1).over(every), "_no_terms": F.max(F.col("vta_tipo").isNull()).over(every),
             "_no_store": F.max(F.col("_store").isNull()).over(every),
             "_bad": F.max(F.greatest("_bad_header", "_bad_buyer")).over(every),
             "_place": F.row_number().over(every.orderBy("fec_oper", "tkt_hora", "fec_venc"))}
    headers = dealt(_header_rows(t, sel, opts, el), DOC_KEY, tasks_for(t.lines)).withColumns(flags).where("_place = 1")  # as their lines
    bodies = document_bodies(document_line_items(t, el, opts)).drop("currency")
    methods = t.lookup("med_pago") if t.lookup("med_pago") is not None else opts.method_map
    df = _with_entries(headers, origin_references(el, t.returns, t.headers), payment_means(el, t.payments, methods)).join(
        bodies, DOC_KEY, "left")

    lines = F.coalesce("line_count", F.lit(0))
    reasons = {
        "duplicate_key": F.col("_rows") > 1, "unknown_buyer": F.col("_unknown"), "no_lines": lines == 0,
        "lost_lines": (lines > 0) & (lines < F.col("all_lines")), "zero_quantity": F.col("zero_lines") > 0,
        "repeated_buyer": F.col("_repeated"), "unknown_sale_type": F.col("_no_terms"), "unknown_store": F.col("_no_store"),
        "no_tax": (lines > 0) & (F.size("rates") == 0), "invalid_character": F.greatest("_bad", "_bad_lines"),
    }
    document = F.struct(
        F.lit(XSI_NAMESPACE).alias("_xmlns:xsi"), F.lit(XSD_NAMESPACE).alias("_xmlns:xsd"),
        _header_struct().alias("ENC"), _issuer_struct().alias("EMI"), _buyer_struct().alias("ADQ"),
        _totals_block().alias("TOT"), _tax_blocks().alias("TIM"), *_authorization_columns(), _item_blocks().alias("ITE"))
    return df.select(*DOC_KEY, "fec_oper", F.array_compact(F.array(*[F.when(c, F.lit(r)) for r, c in reasons.items()])).alias("reasons"),
                     document.alias("document"))


def assemble_documents(t: SalesTables, sel: Selection, opts: DocumentOptions = DocumentOptions(),
                       eligible: DataFrame | None = None) -> DataFrame:
    """One nested row per exportable document: DOC_KEY, ``fec_oper`` and ``document``."""
    return document_rows(t, sel, opts, eligible).where(F.size("reasons") == 0).drop("reasons")


XML_OPTIONS = {"indent": "", "validateName": "false"}


def xml_column() -> Column:
    """The text of ``document``: ``FACTURA`` root for invoices, ``NOTA`` for notes,
    with the namespace declarations and a UTF-8 prolog."""
    def ser(root):
        return F.to_xml("document", {**XML_OPTIONS, "rowTag": root})
    body = F.when(F.col("eve_codi") == INVOICE, ser(INVOICE_TEXTS[5])).otherwise(ser(CREDIT_NOTE_TEXTS[5]))
    return F.concat(F.lit(XML_PROLOG + "\n"), F.rtrim(body))
