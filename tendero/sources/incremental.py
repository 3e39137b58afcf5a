"""Nightly loads into stored ticket tables that rewrite only the days they touch.

The store folder holds ``enc_vent`` and ``det_vent`` in a folder for each
operating day, and ``waiting``, the lines whose header has not come yet.
Every row is stored once, so a load that is repeated changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.functions.joins import broadcast_if_bounded
from tendero.functions.keys import DOC_KEY
from tendero.functions.tasks import TASK_ROWS, dealt
from tendero.session import run_dir
from tendero.sinks.files import exists
from tendero.sources.schemas import SCHEMAS, ddl

DAY = "fec_oper"


def _kept(rows: DataFrame) -> DataFrame:
    """``rows`` in the shared folder, since the tables that they come from are about to be written."""
    path = f"{run_dir(rows.sparkSession, 'ticket_load')}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _days(rows: DataFrame) -> set[dt.date | None]:
    """The operating days of ``rows``; a shop has few enough of them for one machine."""
    return {r[DAY] for r in rows.select(DAY).distinct().collect()}


def _on(days: set[dt.date | None]) -> F.Column:
    """Whether a row is of one of ``days``; NULL is a day like any other."""
    dated = F.col(DAY).isNotNull() & F.col(DAY).isin([d for d in days if d])
    return dated | F.col(DAY).isNull() if None in days else dated


def _by_ticket(rows: DataFrame) -> DataFrame:
    """``rows`` with each ticket in one task of bounded size, so that what follows needn't shuffle them again."""
    width = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return dealt(rows, DOC_KEY, max(width, -(-rows.count() // TASK_ROWS)))


def _unstored(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """The distinct ``rows`` that ``stored`` lacks, where NULLs are equal."""
    both = rows.withColumn("_stored", F.lit(False)).unionByName(stored.withColumn("_stored", F.lit(True)))
    return _by_ticket(both).groupBy(rows.columns).agg(F.max("_stored").alias("_stored")).where("not _stored").drop("_stored")


class TicketStore:
    """The ticket tables stored at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _read(self, name: str, schema: str) -> DataFrame:
        path = f"{self.path}/{name}"
        # The limit tells Spark that there are no rows before it plans a join with them.
        return self.spark.read.schema(schema).parquet(path) if exists(path) else self.spark.createDataFrame([], schema).limit(0)

    def headers(self) -> DataFrame:
        """All stored headers."""
        return self._read("enc_vent", ddl("enc_vent")).select(*[c for c, _ in SCHEMAS["enc_vent"]])  # the day last in the files

    def lines(self) -> DataFrame:
        """All stored lines, each under every operating day of its headers."""
        return self._read("det_vent", f"{ddl('det_vent')}, {DAY} date")

    def waiting(self) -> DataFrame:
        """Lines without a header."""
        return self._read("waiting", ddl("det_vent"))

    def _replace_days(self, name: str, rows: DataFrame) -> None:
        """Write the distinct ``rows`` in place of the days that they are of.

        One shuffle brings equal rows together and the rows of a day into few
        files: a large day is split by ticket.  Old files go when all new ones
        are written, so ``rows`` may come from the table itself.
        """
        sizes = {r[DAY]: r["count"] for r in rows.groupBy(DAY).count().collect()}
        large = {d: -(-n // TASK_ROWS) for d, n in sizes.items() if n > TASK_ROWS}
        parts = F.lit(1)
        for n in set(large.values()):
            parts = F.when(_on({d for d, m in large.items() if m == n}), n).otherwise(parts)
        tasks = max(int(self.spark.conf.get("spark.sql.shuffle.partitions")), -(-sum(sizes.values()) // TASK_ROWS))
        (dealt(rows.withColumn("_part", F.pmod(F.xxhash64(*DOC_KEY), parts)), [DAY, "_part"], tasks).distinct().drop("_part")
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DAY).parquet(f"{self.path}/{name}"))

    def load(self, headers: DataFrame, lines: DataFrame) -> DataFrame:
        """Add new rows of both tables; returns the days that were written, as ``fec_oper``.

        A day is written if it gets a header, or a line for a header stored
        before.  Lines are stored before their headers, so a load that breaks
        off is completed by running it again: its headers still count as new.
        Only rows of days that both sides have are compared.
        """
        stored, stored_lines = self.headers(), self.lines()
        incoming, known = headers.select(stored.columns), _on(_days(stored))
        again = incoming.where(known)
        new = _kept(incoming.where(~known).unionByName(_unstored(again, stored.where(_on(_days(again))))))
        touched = _days(new)

        arrived = _by_ticket(lines.select(self.waiting().columns).unionByName(self.waiting())).distinct()
        days_of = _by_ticket(stored.select(*DOC_KEY, DAY).unionByName(new.select(*DOC_KEY, DAY))).distinct()
        found = _kept(arrived.join(days_of.withColumn("_found", F.lit(True)), DOC_KEY, "left").select(*arrived.columns, DAY, "_found"))
        placed = found.where("_found").drop("_found")
        late = placed.where(~_on(touched))
        touched |= _days(_unstored(late, stored_lines.where(_on(_days(late)))))

        # A header dated to another day than before takes its ticket's stored lines along.
        redated = _kept(new.select(*DOC_KEY, DAY).join(stored.select(DOC_KEY), DOC_KEY, "left_semi").distinct())
        moved = stored_lines.drop(DAY).join(broadcast_if_bounded(redated), DOC_KEY).select(*stored_lines.columns)
        self._replace_days("det_vent", stored_lines.where(_on(touched)).unionByName(placed.where(_on(touched))).unionByName(moved))
        self._replace_days("enc_vent", stored.where(_on(touched)).unionByName(new))
        found.where("_found is null").select(*arrived.columns).write.mode("overwrite").parquet(f"{self.path}/waiting")
        return self.spark.createDataFrame([(d,) for d in touched], f"{DAY} date")


def day_counts(store: TicketStore) -> DataFrame:
    """Stored headers and lines for each operating day."""
    each = lambda rows, n: rows.groupBy(DAY).agg(F.count(F.lit(1)).alias(n))
    headers, lines = each(store.headers(), "headers"), each(store.lines(), "lines").withColumnRenamed(DAY, "_day")
    return headers.join(lines, F.col("_day").eqNullSafe(F.col(DAY)), "left").select(DAY, "headers", F.coalesce("lines", F.lit(0)).alias("lines"))


def incremental_load(store: TicketStore, first: tuple[DataFrame, DataFrame], second: tuple[DataFrame, DataFrame]) -> DataFrame:
    """Two loads of headers and lines in a row, and what each day holds after either.

    Columns: ``fec_oper, headers_before, headers_after, lines_before,
    lines_after`` and ``rewritten``, whether the second load wrote the day.
    """
    store.load(*first)
    before = _kept(day_counts(store)).select(F.col(DAY).alias("_before"), F.col("headers").alias("headers_before"), F.col("lines").alias("lines_before"))
    touched = store.load(*second).select(F.col(DAY).alias("_touched"), F.lit(True).alias("rewritten"))
    count = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return (day_counts(store).join(before, F.col("_before").eqNullSafe(F.col(DAY)), "left")
            .join(touched, F.col("_touched").eqNullSafe(F.col(DAY)), "left")
            .select(DAY, count("headers_before"), F.col("headers").alias("headers_after"), count("lines_before"),
                    F.col("lines").alias("lines_after"), F.coalesce("rewritten", F.lit(False)).alias("rewritten")))
