"""Per-document and per-line tax aggregates.

Lines of one VAT rate share a divisor, so their amounts are summed first and
divided once: a total is the exact fraction, rounded half away from zero at
the end, whatever the amounts' size.  Every grouping starts with the
document key, so the lines of a document meet in one shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendero.functions.keys import DOC_KEY
from tendero.functions.numeric import divided, round_to, total
from tendero.functions.tasks import tasks_for
from tendero.operators.lines import amount_and_rate, excise, lines_of, surviving_lines
from tendero.operators.selection import Selection, eligible_documents

# The only tax in the aggregates: the per-unit consumption tax stays inside
# net amounts and outside the taxable base.
VAT = "IVA"


def eligible_lines(headers: DataFrame, lines: DataFrame, packs: DataFrame, items: DataFrame,
                   resolutions: DataFrame, sel: Selection) -> DataFrame:
    """Surviving line rows of eligible documents, each once.

    Items are resolved first, so the lines of a document stay together from
    the join with its key on.
    """
    return lines_of(eligible_documents(headers, resolutions, sel), surviving_lines(lines, packs, items), tasks_for(lines))


def amount_sums() -> list[Column]:
    """Exact sums over lines of one VAT rate, and how many lines there are."""
    return [F.count(F.lit(1)).alias("lines"), F.sum("val_vent").alias("gross"), F.sum(amount_and_rate()[0]).alias("amount"),
            F.sum(excise()).alias("excise"), F.sum("val_dcto").alias("discount")]


def with_taxes(sums: DataFrame) -> DataFrame:
    """Add the taxable base and the VAT of ``amount`` at rate ``iva_porc``, each in two parts (see ``divided``)."""
    rate = (F.lit(100) + F.col("iva_porc")).cast("decimal(6,2)")
    whole, rest = divided(F.col("amount").cast("decimal(33,5)") * F.lit(100), rate)
    return (sums.withColumns({"base": whole, "base_rest": rest})
                .withColumns({"vat": F.col("amount").cast("decimal(30,6)") - F.col("base").cast("decimal(30,6)"),
                              "vat_rest": -F.col("base_rest")}))


def rate_sums(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Sums, base and VAT per group and VAT rate; a NULL rate has no base and no VAT."""
    return with_taxes(lines.groupBy(*keys, "iva_porc").agg(*amount_sums()))


def summed(c: str) -> Column:
    """The sum of a two-part column over rates."""
    return total(F.sum(c), F.sum(f"{c}_rest"))


def line_count(lines: DataFrame) -> DataFrame:
    """Surviving lines per document."""
    return lines.groupBy(*DOC_KEY).agg(F.count(F.lit(1)).alias("line_count"))


def total_columns() -> dict[str, Column]:
    """A document's totals, as aggregates over the sums of its rates."""
    gross = F.sum("gross")
    return {
        "gross": gross.cast("decimal(38,2)"), "base": round_to(summed("base"), 6), "vat": round_to(summed("vat"), 6),
        "excise": round_to(F.sum("excise"), 6), "discount": F.sum("discount").cast("decimal(38,2)"),
        "net": round_to(total(gross.cast("decimal(29,6)") - F.sum("vat").cast("decimal(29,6)"), -F.sum("vat_rest")), 6),
    }


def totals(lines: DataFrame) -> DataFrame:
    """Gross, base, VAT, excise, discount and net per document."""
    return rate_sums(lines, DOC_KEY).groupBy(*DOC_KEY).agg(*[c.alias(k) for k, c in total_columns().items()])


def tax_by_type(lines: DataFrame, keys: list[str]) -> DataFrame:
    """VAT per group; groups whose lines all lack a rate give no row."""
    return (rate_sums(lines.where("iva_porc is not null"), keys).groupBy(*keys)
            .agg(round_to(summed("vat"), 6).alias("amount")).select(*keys, F.lit(VAT).alias("tax_type"), "amount"))


def tax_by_rate(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Base and VAT per group and rate; lines without a rate take no part."""
    return rate_sums(lines.where("iva_porc is not null"), keys).select(
        *keys, F.lit(VAT).alias("tax_type"), F.col("iva_porc").cast("decimal(38,6)").alias("rate"),
        round_to(total(F.col("base"), F.col("base_rest")), 6).alias("base"),
        round_to(total(F.col("vat"), F.col("vat_rest")), 6).alias("amount"))


def document_line_count(headers, lines, packs, items, resolutions, sel: Selection) -> DataFrame:
    """Number of surviving lines per eligible document."""
    return line_count(eligible_lines(headers, lines, packs, items, resolutions, sel))


def document_totals(headers, lines, packs, items, resolutions, sel: Selection) -> DataFrame:
    """Totals over surviving lines per eligible document."""
    return totals(eligible_lines(headers, lines, packs, items, resolutions, sel))


def document_tax_by_type(headers, lines, packs, items, resolutions, sel: Selection) -> DataFrame:
    """Tax per eligible document and tax type, excise excluded."""
    return tax_by_type(eligible_lines(headers, lines, packs, items, resolutions, sel), DOC_KEY)


def document_tax_by_rate(headers, lines, packs, items, resolutions, sel: Selection) -> DataFrame:
    """Base and tax per eligible document, tax type and rate; 0% groups kept."""
    return tax_by_rate(eligible_lines(headers, lines, packs, items, resolutions, sel), DOC_KEY)


def line_tax_by_type(headers, lines, packs, items, resolutions, sel: Selection) -> DataFrame:
    """Tax per document line counter and tax type; lines sharing a counter add up."""
    return tax_by_type(eligible_lines(headers, lines, packs, items, resolutions, sel), DOC_KEY + ["tkt_cons"])


def line_tax_by_rate(headers, lines, packs, items, resolutions, sel: Selection) -> DataFrame:
    """Base and tax per document line counter, tax type and rate."""
    return tax_by_rate(eligible_lines(headers, lines, packs, items, resolutions, sel), DOC_KEY + ["tkt_cons"])


def daily_tax_by_rate(headers, lines, packs, items, resolutions, date_from, date_to) -> DataFrame:
    """Taxable base and VAT per store, operating date and VAT rate of eligible invoices.

    Lines are first summed per document and rate, then per store, day and
    rate, where documents are counted and the amount is divided once.
    """
    sel = Selection(0, date_from, date_to)
    docs = eligible_documents(headers, resolutions, sel).select(*DOC_KEY, "fec_oper").distinct()
    per_doc = (lines_of(docs, surviving_lines(lines, packs, items), tasks_for(lines)).join(docs, DOC_KEY, "inner")
               .groupBy(*DOC_KEY, "fec_oper", "iva_porc").agg(*amount_sums()))
    out = with_taxes(per_doc.groupBy("bod_codi", "fec_oper", "iva_porc").agg(
        F.count(F.lit(1)).alias("n_documents"), F.sum("amount").alias("amount"), F.sum("gross").alias("gross")))
    return out.select("bod_codi", "fec_oper", "iva_porc", "n_documents",
                      round_to(total(F.col("base"), F.col("base_rest")), 6).alias("base"),
                      round_to(total(F.col("vat"), F.col("vat_rest")), 6).alias("vat"),
                      F.col("gross").cast("decimal(38,2)").alias("gross"))
