"""Streaming document export: each eligible ticket exported once, when its day is closed.

Headers and lines arrive as file streams in any order, and nothing in a row
says how many lines its ticket has.  So the stream collects rows, and the
end of a day, which the stores know, makes its tickets complete:
``DocumentExportStream.close`` exports every ticket dated up to a day that
has not been exported before.

State lies next to the stream's checkpoint, in folders written whole by one
micro-batch or one closing, so work repeated after a failure replaces itself:

* ``headers``, ``lines`` - all rows received, by micro-batch,
* ``open_lines``         - lines of tickets not closed yet, or without a header so far, as of a closing,
* ``done``               - the outcome of each ticket a closing finished,
* ``late_lines``         - lines that came after their ticket was exported, for correction by hand,
* ``closings``           - each closing's day and the last micro-batch that it saw.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.functions.keys import DOC_KEY
from tendero.operators.selection import Selection, eligible_documents
from tendero.plans import export as exp
from tendero.sources.bundle import SalesTables
from tendero.sources.schemas import SCHEMAS, ddl
from tendero.streaming.sales import read_table_stream, ticket_events
from tendero.streaming.state import BatchState

DONE = ("bod_codi string, caj_codi string, eve_codi int, tkt_nmro bigint, nro_reso string, "
        "fec_oper date, file_name string, status string")


class DocumentExportStream:
    """Exports the tickets of ``sel`` from header and line streams into ``out_dir``.

    ``tables`` gives the other tables of the document build (buyers, items,
    packs, payments, returns, resolutions).  It is called for each closing,
    so payments and returns recorded since the last one are seen.  Files go
    to ``{out_dir}/xml`` and state to ``{out_dir}/_state``.
    """

    def __init__(self, spark: SparkSession, tables: Callable[[], SalesTables], sel: Selection, out_dir: str):
        self.spark, self.tables, self.sel, self.out_dir = spark, tables, sel, out_dir
        state = lambda name, schema: BatchState(spark, f"{out_dir}/_state/{name}", schema)
        self.headers, self.lines = state("headers", ddl("enc_vent")), state("lines", ddl("det_vent"))
        self.open_lines, self.late_lines = state("open_lines", ddl("det_vent")), state("late_lines", ddl("det_vent"))
        self.done, self.closings = state("done", DONE), state("closings", "until date, seen bigint")

    def process(self, events: DataFrame, batch_id: int) -> None:
        """Keep the rows of one micro-batch."""
        rows = events.persist()
        for kind, table, state in (("H", "enc_vent", self.headers), ("L", "det_vent", self.lines)):
            state.write(rows.filter(F.col("kind") == kind).select(*[c for c, _ in SCHEMAS[table]]), batch_id)
        rows.unpersist()

    def close(self, until: dt.date) -> None:
        """Export all tickets dated up to ``until`` that no earlier closing finished.

        Original sales are looked up among all headers received.  A document
        whose file name an earlier closing used is rejected.  Batches that
        arrive while this runs wait for the next closing.
        """
        earlier = self.closings.batch_ids()
        n = earlier[-1] + 1 if earlier else 0
        seen = self.closings.read_batch(earlier[-1]).first().seen if earlier else -1
        last = min(self.headers.finished(), self.lines.finished())
        headers, finished = self.headers.read(before=last + 1), self.done.read(before=n)
        lines = self.open_lines.latest(n).unionByName(self.lines.read(before=last + 1, after=seen))
        closed = (headers.filter(F.col("fec_oper") <= F.lit(until))
                         .join(finished.select(*DOC_KEY), DOC_KEY, "left_anti").checkpoint(eager=True))

        t = self.tables().with_(headers=headers, lines=lines)
        eligible = eligible_documents(closed, t.resolutions, self.sel)
        used = finished.filter("status = 'exported'").select("file_name").distinct()
        documents = exp.build_export(t, self.sel, eligible=eligible).documents
        files = exp.write_documents(documents.join(used, "file_name", "left_anti"), f"{self.out_dir}/xml").select("file_name", "size")
        status = F.when(F.col("size").isNull(), F.lit("rejected")).otherwise(F.lit("exported"))
        outcome = exp.document_manifest(eligible).join(files, "file_name", "left").select(*DOC_KEY, "fec_oper", "file_name", status.alias("status"))
        others = (closed.select(*DOC_KEY, "fec_oper").distinct().join(outcome.select(*DOC_KEY), DOC_KEY, "left_anti")
                        .select("*", F.lit(None).cast("string").alias("file_name"), F.lit("not eligible").alias("status")))
        self.done.write(outcome.unionByName(others), n)

        late = lines.join(finished.filter("status <> 'not eligible'").select(*DOC_KEY).distinct(), DOC_KEY, "left_semi")
        self.late_lines.write(late, n)
        settled = finished.select(*DOC_KEY).unionByName(closed.select(*DOC_KEY))
        self.open_lines.write(lines.join(settled, DOC_KEY, "left_anti"), n)
        # Written last: a closing counts once all of the above is there.
        self.closings.write(self.spark.createDataFrame([(until, last)], self.closings.schema), n)

    def manifest(self) -> DataFrame:
        """Key, date, file name and outcome of every eligible ticket finished so far."""
        return self.done.read().filter("status <> 'not eligible'")


def run_export_stream(spark: SparkSession, source_dir: str, job: DocumentExportStream, *,
                      max_files: int | None = None, trigger: dict | None = None):
    """Run ``job`` over the header and line files of ``source_dir``.

    With the default trigger the query processes the files available now and
    stops; a rerun with the same ``out_dir`` resumes from its checkpoint.
    """
    events = ticket_events(read_table_stream(spark, source_dir, "enc_vent", max_files),
                           read_table_stream(spark, source_dir, "det_vent", max_files))
    q = (events.writeStream.foreachBatch(job.process)
         .option("checkpointLocation", f"{job.out_dir}/_state/_checkpoint")
         .trigger(**(trigger or {"availableNow": True})).start())
    if not trigger:
        q.awaitTermination()
    return q
