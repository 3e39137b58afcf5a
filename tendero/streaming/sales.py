"""Streaming daily net units and store totals from header and line streams.

Headers and lines arrive as two streams, in any order and with any delay.
Structured Streaming's own stateful operators do the matching: streaming
``dropDuplicates`` removes repeated rows and a stream-stream inner join
pairs every header with every line of its ticket exactly once, whichever
arrives first.  No watermark is set, because no row may be dropped as late;
the join and deduplication state lives in the state store (RocksDB in the
recommended session), so a batch looks up only its own keys instead of
rereading the history.  Each micro-batch's increments are written by
``foreachBatch`` as batch-keyed Parquet (see :class:`BatchState`); a
restart replays an unfinished batch into the same folder, so nothing is
double counted.  The current result is the sum of the increments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.functions.keys import CREDIT_NOTE, DOC_KEY, INVOICE, LINE_KEY
from tendero.operators.inventory import _signed_units
from tendero.sources.schemas import ddl
from tendero.sources.tables import typed
from tendero.streaming.state import BatchState

TICKET_KEY = ["bod_codi", "caj_codi", "eve_codi", "tkt_nmro"]
_LINE_COLS = ["tkt_cons", "cod_barr", "uni_codi", "can_arti", "val_vent", "val_unit", "val_dcto",
              "ipo_valo", "iva_porc", "val_frac"]
_HEADER_COLS = ["fec_oper", "tkt_esta", "cod_clte", "pre_reso", "tkt_hora", "fec_venc", "cufe", "tipo_dev",
                "tip_vent", "fec_grab"]


def read_table_stream(spark: SparkSession, folder: str, table: str, max_files: int | None = None) -> DataFrame:
    """Stream ``table`` from ``folder``: the parts in ``{folder}/{table}/`` when that
    folder exists, else the file ``{folder}/{table}.parquet``; typed and normalized."""
    from tendero.sinks.files import exists
    r = spark.readStream.schema(ddl(table))
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    if exists(f"{folder}/{table}") and not exists(f"{folder}/{table}.parquet"):
        src = r.parquet(f"{folder}/{table}")
    else:
        src = r.option("pathGlobFilter", f"{table}.parquet").parquet(folder)
    return typed(src, table)


def ticket_events(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """One stream of header and line events with a ``kind`` column."""
    h = headers.select(F.lit("H").alias("kind"), *DOC_KEY, *_HEADER_COLS,
                       *[F.lit(None).cast(t).alias(c) for c, t in _line_types()])
    ln = lines.select(F.lit("L").alias("kind"), *DOC_KEY,
                      *[F.lit(None).cast(t).alias(c) for c, t in _header_types()], *_LINE_COLS)
    return h.unionByName(ln)


def _types(table, cols):
    from tendero.sources.schemas import SCHEMAS
    d = dict(SCHEMAS[table])
    return [(c, d[c]) for c in cols]


def _line_types():
    return _types("det_vent", _LINE_COLS)


def _header_types():
    return _types("enc_vent", _HEADER_COLS)


class DailyNetSales:
    """Net units per store, operating day and barcode over posted invoices and notes.

    Every posted header row meets every line row of its ticket (store, till,
    type, number), as in the batch job, so repeated rows multiply.  The
    pairing is a stream-stream inner join: whichever of a header and a line
    arrives second finds the first in the join state, so each pair is
    emitted once.
    """

    INC = "bod_codi string, fec_oper date, cod_barr string, quantity decimal(38,6)"

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.increments = BatchState(spark, f"{state_dir}/increments", self.INC)

    def stream(self, headers: DataFrame, lines: DataFrame) -> DataFrame:
        h = headers.filter((F.col("tkt_esta") == "G") & F.col("eve_codi").isin(INVOICE, CREDIT_NOTE)) \
                   .select(*TICKET_KEY, "fec_oper")
        ln = lines.select(*TICKET_KEY, "cod_barr", "can_arti", "val_frac")
        return ln.join(h, TICKET_KEY, "inner").select("bod_codi", "fec_oper", "cod_barr",
                                                      _signed_units().alias("quantity"))

    def process(self, rows: DataFrame, batch_id: int) -> None:
        inc = rows.groupBy("bod_codi", "fec_oper", "cod_barr").agg(
            F.sum("quantity").cast("decimal(38,6)").alias("quantity"))
        self.increments.write(inc, batch_id)

    def result(self) -> DataFrame:
        return (self.increments.read().groupBy("bod_codi", "fec_oper", "cod_barr")
                .agg(F.sum("quantity").cast("decimal(38,6)").alias("quantity")))


class StoreTotals:
    """Posted invoices, notes and net amount per store and day, repeats counted once.

    Headers are deduplicated on (key, date) and lines on all their columns
    by streaming ``dropDuplicates``, whose state remembers every row seen, so
    a repeat arriving any time later is dropped.  Each distinct header
    counts once, and meets each distinct line of its key once through the
    stream-stream join.
    """

    INC = ("bod_codi string, fec_oper date, n_invoices bigint, n_notes bigint, "
           "net_amount decimal(38,2)")

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.increments = BatchState(spark, f"{state_dir}/increments", self.INC)

    def stream(self, headers: DataFrame, lines: DataFrame) -> DataFrame:
        h = (headers.filter((F.col("tkt_esta") == "G") & F.col("eve_codi").isin(INVOICE, CREDIT_NOTE))
             .select(*DOC_KEY, "fec_oper").dropDuplicates())
        ln = lines.select(*LINE_KEY, *_LINE_COLS[1:]).dropDuplicates()
        sign = F.when(F.col("eve_codi") == INVOICE, F.lit(1)).otherwise(F.lit(-1))
        counts = h.select("bod_codi", "fec_oper",
                          (F.col("eve_codi") == INVOICE).cast("bigint").alias("n_invoices"),
                          (F.col("eve_codi") == CREDIT_NOTE).cast("bigint").alias("n_notes"),
                          F.lit(None).cast("decimal(38,2)").alias("amount"))
        amounts = ln.join(h, DOC_KEY, "inner").select(
            "bod_codi", "fec_oper", F.lit(0).cast("bigint").alias("n_invoices"),
            F.lit(0).cast("bigint").alias("n_notes"), (sign * F.col("val_vent")).cast("decimal(38,2)").alias("amount"))
        return counts.unionByName(amounts)

    def process(self, rows: DataFrame, batch_id: int) -> None:
        inc = rows.groupBy("bod_codi", "fec_oper").agg(
            F.sum("n_invoices").cast("bigint").alias("n_invoices"),
            F.sum("n_notes").cast("bigint").alias("n_notes"),
            F.sum("amount").cast("decimal(38,2)").alias("net_amount"))
        self.increments.write(inc, batch_id)

    def result(self) -> DataFrame:
        return (self.increments.read().groupBy("bod_codi", "fec_oper")
                .agg(F.sum("n_invoices").cast("bigint").alias("n_invoices"),
                     F.sum("n_notes").cast("bigint").alias("n_notes"),
                     F.sum("net_amount").cast("decimal(38,2)").alias("net_amount")))


def run_stream(spark: SparkSession, source_dir: str, state_dir: str, job, *,
               max_files: int | None = None, trigger: dict | None = None):
    """Run ``job`` (a :class:`DailyNetSales` or :class:`StoreTotals`) over the
    header and line files of ``source_dir``; ``state_dir`` holds the
    checkpoint and the increments.

    With the default trigger the query processes what is available and
    stops; a rerun with the same ``state_dir`` resumes from its checkpoint.
    Returns the finished or running query.
    """
    rows = job.stream(read_table_stream(spark, source_dir, "enc_vent", max_files),
                      read_table_stream(spark, source_dir, "det_vent", max_files))
    w = rows.writeStream.foreachBatch(job.process).option("checkpointLocation", f"{state_dir}/_checkpoint")
    q = w.trigger(**(trigger or {"availableNow": True})).start()
    if not trigger:
        q.awaitTermination()
    return q
