"""Streaming jobs: two arrival waves with a restart between them must end where the
batch loaders end, and replaying the same files must change nothing."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from conftest import sf_dir
from marquee.functions.columns import file_number
from marquee.plans import analyses
from marquee.plans.dumps import latest_ratings
from marquee.sources.loaders import DumpLoader
from marquee.sources.tables import read_table
from marquee.streaming import dump_stream


def _rows(df):
    return sorted((tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect()), key=repr)


def _run(spark, dump, start):
    landing = tempfile.mkdtemp(prefix="landing-")
    ckpt, out = tempfile.mkdtemp(prefix="stream-ckpt-"), tempfile.mkdtemp(prefix="stream-out-")
    seq = file_number("file_name")
    # Higher-numbered files arrive first; the second wave is read after a restart.
    for wave in (seq % 2 == 0, seq % 2 == 1):
        dump.where(wave).repartition("file_name").write.mode("append").parquet(landing)
        start(spark, landing, out, ckpt, available_now=True, max_files_per_trigger=1).awaitTermination()
    # Landing the first wave again must leave every result unchanged.
    dump.where(seq % 2 == 0).repartition("file_name").write.mode("append").parquet(landing)
    start(spark, landing, out, ckpt, available_now=True, max_files_per_trigger=1).awaitTermination()
    return out


def test_streams_match_batch(spark, data_root):
    dump = read_table(spark, sf_dir(data_root, "sf0.001"), "dump_lines")
    loader = DumpLoader(dump)

    out = _run(spark, dump, dump_stream.start_title_ingest)
    assert _rows(dump_stream.title_table(spark, out)) == _rows(loader.load("title.basics"))

    out = _run(spark, dump, dump_stream.start_ratings_upsert)
    assert _rows(dump_stream.latest_table(spark, out)) == _rows(latest_ratings(loader.load("title.ratings")))

    out = _run(spark, dump, dump_stream.start_genre_runtime_stats)
    want = analyses.genre_runtime_stats(loader.table("title.basics"))
    got = dump_stream.genre_stats_table(spark, out).select(*want.columns)
    assert _rows(got) == _rows(want)
    assert _rows(got.where(F.col("genre").isNull())) == []
