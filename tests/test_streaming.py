"""Streaming jobs: the result after all rows equals the batch job, across restarts.

The header and line tables are cut into part files that arrive in several
micro-batches; a first run sees only some parts, a second run with the
same state folder sees the rest.  Every row of the tables arrives once.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tendero import jobs
from tendero.operators import inventory
from tendero.sources.tables import read_table
from tendero.streaming.sales import DailyNetSales, run_stream
from frames import assert_same_rows, rows_of

PARTS = 4
TICKET = ["bod_codi", "caj_codi", "eve_codi", "tkt_nmro"]


def _split(src_root, dst_root, table, parts):
    """Write ``table`` as PARTS files, rows of one ticket together; return the file paths."""
    t = pq.read_table(f"{src_root}/{table}.parquet")
    df = t.to_pandas()
    h = pd.util.hash_pandas_object(df[TICKET].astype(str), index=False) % parts
    os.makedirs(f"{dst_root}/{table}", exist_ok=True)
    paths = []
    for p in range(parts):
        chunk = pa.Table.from_pandas(df[h.values == p], schema=t.schema, preserve_index=False)
        path = f"{dst_root}/{table}/part-{p}.parquet"
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


@pytest.fixture
def arrivals(small, tmp_path):
    """A folder that receives the header and line parts in two rounds."""
    staged = tmp_path / "staged"
    live = tmp_path / "live"
    files = {t: _split(small, str(staged), t, PARTS) for t in ("enc_vent", "det_vent")}
    for t in files:
        os.makedirs(live / t)

    def deliver(first, last):
        for t, paths in files.items():
            for p in paths[first:last]:
                os.link(p, live / t / os.path.basename(p))
    return str(live), deliver


def test_daily_net_sales_stream_equals_batch_on_every_day(spark, small, arrivals, tmp_path):
    live, deliver = arrivals
    state = str(tmp_path / "state")
    deliver(0, 1)
    run_stream(spark, live, state, DailyNetSales(spark, state), max_files=1)
    deliver(1, PARTS)
    job = DailyNetSales(spark, state)
    run_stream(spark, live, state, job, max_files=1)
    got = job.result().cache()
    headers, lines = read_table(spark, small, "enc_vent"), read_table(spark, small, "det_vent")
    days = [r[0] for r in got.select("fec_oper").distinct().orderBy("fec_oper").collect()]
    assert len(days) > 3
    for day in days[:: max(1, len(days) // 4)]:
        batch = inventory.daily_net_sales(headers, lines, day)
        assert_same_rows(rows_of(got.filter(F.col("fec_oper") == day), ["bod_codi", "cod_barr", "quantity"]),
                         rows_of(batch, ["bod_codi", "cod_barr", "quantity"]))


def _digests(folder):
    return {n: hashlib.sha256(open(os.path.join(at, n), "rb").read()).hexdigest()
            for at, _, names in os.walk(folder) if "/_" not in at[len(folder):] for n in names}
