"""Document lines: item resolution, numbering and the tax split.

Line amounts are tax inclusive.  The split backs the per-unit excise and the
VAT out of each amount with exact decimal quotients.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tendero.functions.codes import TAXED_GOODS, UNTAXED_GOODS
from tendero.functions.joins import broadcast_if_bounded, skew_join
from tendero.functions.keys import DOC_KEY, LINE_KEY
from tendero.functions.numeric import quotient, round_to
from tendero.functions.tasks import dealt

LINE_ID = LINE_KEY + ["cod_barr"]


def document_lines(eligible: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines joined to eligible header rows on all five key columns.

    Every eligible row meets every line row of its key, so repeated headers
    or lines multiply; lines of missing or ineligible headers drop.
    """
    return lines.join(eligible.select(*DOC_KEY), DOC_KEY, "inner")


def lines_of(keys: DataFrame, lines: DataFrame, tasks: int | None = None) -> DataFrame:
    """Lines whose key is among ``keys``, each line row once (a semi join).

    With ``tasks`` the lines are dealt to so many tasks by document, and
    later steps by document run in the same tasks.
    """
    return dealt(lines, DOC_KEY, tasks).join(dealt(keys.select(*DOC_KEY), DOC_KEY, tasks), DOC_KEY, "left_semi")


def resolve_line_items(lines: DataFrame, packs: DataFrame, items: DataFrame,
                       units: DataFrame | None = None, keep_unknown: bool = False) -> DataFrame:
    """Resolve each line's barcode to its item; lines of unknown items drop.

    A barcode that is a pack resolves to the pack's parent item, which must
    exist in the item master; any other barcode must itself be a master item.
    A pack keeps its own code and description.  ``units`` (``uni_codi,
    uni_codi_dian``), when given, also drops lines of unknown units and adds
    the authority unit code.  With ``keep_unknown`` no line drops, and
    ``item_code`` is NULL on those that would have.

    All line columns pass through, plus ``item_code``, ``parent_code``,
    ``description``, ``unit_code`` and the parent's measures.
    """
    p = packs.select(F.col("art_codi_frac").alias("cod_barr"),
                     F.col("art_codi").alias("_pack_parent"),
                     F.col("art_desc_frac").alias("_pack_desc"),
                     F.col("uni_codi").alias("_pack_unit"))
    m = items.select(F.col("art_codi").alias("parent_code"),
                     F.col("art_desc").alias("_item_desc"), F.lit(True).alias("_known"),
                     "uni_comp", "emb_comp", "pum_unid", "pum_cant")
    how = "left" if keep_unknown else "inner"
    # A few barcodes (the bag) carry a large share of all lines.  Packs and
    # items of bounded size are broadcast; larger ones are joined with the
    # hot barcodes and their parents salted over many tasks.
    out = skew_join(lines, p, ["cod_barr"], "left")
    out = skew_join(out.withColumn("parent_code", F.coalesce("_pack_parent", "cod_barr")), m, ["parent_code"], how)
    known = F.col("_known")
    if units is not None:
        out = out.join(broadcast_if_bounded(units.select("uni_codi", "uni_codi_dian", F.lit(True).alias("_unit"))), "uni_codi", how)
        known = known & F.col("_unit")
    out = out.withColumns({
        "item_code": F.when(known, F.col("cod_barr")),
        "description": F.coalesce("_pack_desc", "_item_desc"),
        "unit_code": F.coalesce("_pack_unit", "uni_codi"),
        "is_pack": F.col("_pack_parent").isNotNull(),
    })
    return out.drop("_pack_parent", "_pack_desc", "_pack_unit", "_item_desc", "_known", "_unit")


def surviving_lines(lines: DataFrame, packs: DataFrame, items: DataFrame) -> DataFrame:
    """Line rows whose item resolves, with their columns unchanged."""
    return resolve_line_items(lines, packs, items).select(*lines.columns)


def line_renumber(resolved: DataFrame) -> DataFrame:
    """Gapless ``line_no`` 1..n per document in ``tkt_cons`` order.

    Ties on ``tkt_cons`` are broken by barcode, amount and quantity (NULL
    first); exact repeats take consecutive numbers.  The window is
    partitioned by document, so it runs in the same shuffle as the other
    per-document steps.
    """
    w = Window.partitionBy(*DOC_KEY).orderBy(
        F.col("tkt_cons").asc_nulls_first(), F.col("cod_barr").asc_nulls_first(),
        F.col("val_vent").asc_nulls_first(), F.col("can_arti").asc_nulls_first())
    return resolved.withColumn("line_no", F.row_number().over(w).cast("int"))


# --- tax split -------------------------------------------------------------
#
# Every product below is cast to a type that holds it exactly before it is
# used again; Spark would otherwise cut scale on wide decimal products.

def excise() -> Column:
    # ipo_valo decimal(18,2) x can_arti decimal(12,3): exact at scale 5.
    return F.col("ipo_valo") * F.col("can_arti")


def amount_and_rate() -> tuple[Column, Column]:
    """``val_vent - excise`` as decimal(32,5) and ``100 + iva`` as decimal(6,2), both exact for every input."""
    return F.col("val_vent") - excise(), (F.lit(100) + F.col("iva_porc")).cast("decimal(6,2)")


def _times_iva(amount: Column) -> Column:
    # decimal(32,5) x decimal(5,2) is decimal(38,7), exact; no line comes near 10^30.
    return (amount * F.col("iva_porc")).cast("decimal(37,7)")


def tax_split_columns() -> dict[str, Column]:
    """Excise, base and VAT of a line; base and VAT at 6 places.

    excise = ipo_valo * can_arti (exact); base = (val_vent - excise) /
    (1 + iva/100); vat = (val_vent - excise) * (iva/100) / (1 + iva/100),
    which equals val_vent - excise - base exactly.  NULL inputs or a zero
    divisor give NULL.
    """
    amount, rate = amount_and_rate()
    return {
        "excise": excise(),
        "base": quotient(amount * F.lit(100), rate, num_scale=5, den_type=(6, 2)),
        "vat": quotient(_times_iva(amount), rate, num_scale=7, den_type=(6, 2)),
    }


def with_tax_split(lines: DataFrame) -> DataFrame:
    """Add ``excise``, ``base`` and ``vat``."""
    return lines.withColumns(tax_split_columns())


def line_tax_split(lines: DataFrame) -> DataFrame:
    """Excise, base and VAT of every line row, rounded to 6 places."""
    return with_tax_split(lines).select(*LINE_ID, round_to(F.col("excise"), 6).alias("excise"),
                                           "base", "vat")


def excise_rate_column() -> Column:
    """Excise as a percentage of the line's base, exact to 6 places.

    100 * excise / base simplifies to excise * (100 + iva) / (val_vent - excise),
    one exact quotient.  0 when the amount is not positive; otherwise NULL
    when an input is NULL, the base is 0, or a VAT rate of -100 leaves none.
    """
    amount, rate = amount_and_rate()
    share = quotient(excise() * rate, amount, num_scale=7, den_type=(32, 5))
    return (F.when(F.col("val_vent") <= 0, F.lit(0)).when(rate != 0, share)).cast("decimal(38,6)")


def line_excise_rate(lines: DataFrame) -> DataFrame:
    """Excise rate of every line row."""
    return lines.select(*LINE_ID, excise_rate_column().alias("excise_rate"))


def unpivot_taxes(split: DataFrame, include: tuple[str, ...] = ("IVA", "IC")) -> DataFrame:
    """Long form: one row per line and tax type, with ``tax_type, amount, rate``.

    ``split`` carries ``vat``, ``excise`` and ``excise_rate``.  A pair whose
    amount and rate are both NULL gives no row.  Only the types in
    ``include`` are generated, so excluded taxes never enter the plan.
    """
    pairs = {
        "IVA": (F.col("vat"), F.col("iva_porc").cast("decimal(38,6)")),
        "IC": (F.col("excise"), F.col("excise_rate")),
    }
    structs = [F.struct(F.lit(t).alias("tax_type"), pairs[t][0].alias("amount"),
                        pairs[t][1].alias("rate")) for t in include]
    keep = [c for c in split.columns if c not in ("vat", "excise", "excise_rate", "base_for_rate")]
    out = split.select(*keep, F.inline(F.array(*structs)))
    return out.filter(F.col("amount").isNotNull() | F.col("rate").isNotNull())


def line_tax_unpivot(lines: DataFrame) -> DataFrame:
    """Line taxes in long form, values rounded to 6 places."""
    split = with_tax_split(lines).withColumn("excise_rate", excise_rate_column())
    split = split.withColumn("excise", round_to(F.col("excise"), 6))
    out = unpivot_taxes(split.select(*LINE_ID, "iva_porc", "vat", "excise", "excise_rate"))
    return out.select(*LINE_ID, "tax_type", round_to(F.col("amount"), 6).alias("amount"),
                      round_to(F.col("rate"), 6).alias("rate"))


def net_value_columns() -> dict[str, Column]:
    """Net amount, net unit price and goods class of a line, exact to 6 places.

    With iva in per cent and amount = val_vent - excise, net = val_vent - vat
    is (100 * val_vent + excise * iva) / (100 + iva), and net_unit =
    val_unit - vat / can_arti is (val_unit * can_arti * (100 + iva) -
    amount * iva) / (can_arti * (100 + iva)): one quotient each, so it rounds
    once.  The sign of the VAT needs no division.
    """
    amount, rate = amount_and_rate()
    net = (F.col("val_vent") * F.lit(100) + _times_iva(excise())).cast("decimal(38,7)")
    whole = (F.col("val_unit") * F.col("can_arti") * rate).cast("decimal(37,7)") - _times_iva(amount)
    vat_sign = F.signum(amount) * F.signum("iva_porc") * F.signum(rate)
    return {
        "net": quotient(net, rate, num_scale=7, den_type=(6, 2)),
        "net_unit": quotient(whole, F.col("can_arti") * rate, num_scale=7, den_type=(19, 5)),
        "goods_class": F.when(vat_sign > 0, F.lit(TAXED_GOODS)).otherwise(F.lit(UNTAXED_GOODS)),
    }


def line_net_values(lines: DataFrame) -> DataFrame:
    """Net amount, net unit price and goods class of every line row."""
    return lines.select(*LINE_ID, *[v.alias(k) for k, v in net_value_columns().items()])


def discount_columns() -> dict[str, Column]:
    """Discount detail of a line with ``val_dcto > 0``, else NULL columns.

    pre_discount_base = base + val_dcto = (100 * amount + val_dcto * (100 +
    iva)) / (100 + iva) with amount = val_vent - excise, rounded to 6 places;
    ratio = val_dcto / (base + val_dcto) as a fraction to 2 places.
    """
    amount, rate = amount_and_rate()
    has = F.col("val_dcto") > 0
    discount = F.col("val_dcto") * rate                                            # (25,4)
    whole = (amount * F.lit(100)).cast("decimal(35,5)") + discount                 # (36,5)
    ratio = F.round(F.try_divide(discount, whole), 2)
    return {
        "discount": F.when(has, F.col("val_dcto")),
        "pre_discount_base": F.when(has, quotient(whole, rate, num_scale=5, den_type=(6, 2))),
        "ratio": F.when(has & (rate != 0), ratio.cast("decimal(10,2)")),
    }


def line_discount(lines: DataFrame) -> DataFrame:
    """Discount detail of every discounted line row."""
    return (lines.filter(F.col("val_dcto") > 0)
                 .select(*LINE_ID, *[v.alias(k) for k, v in discount_columns().items()]))
