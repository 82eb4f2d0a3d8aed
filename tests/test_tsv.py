"""Reading raw TSV dump files back: exact file names, line numbers and text, also
when files are cut into many splits."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq

from conftest import sf_dir
from marquee.schemas import TITLE_RATINGS
from marquee.sources.loaders import DumpLoader
from marquee.sources.tsv import read_dump_files, render_tsv


def test_read_dump_files_numbers_lines(spark, data_root):
    lines = pq.read_table(os.path.join(sf_dir(data_root, "sf0.01"), "dump_lines.parquet")).to_pylist()
    folder = tempfile.mkdtemp(prefix="dump-files-")
    by_file = {}
    for r in lines:
        by_file.setdefault(r["file_name"], []).append((r["line_no"], r["line"]))
    for name, rows in by_file.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write("".join(line + "\n" for _, line in sorted(rows)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        numbered = read_dump_files(spark, folder + "/*.tsv")
        # The files would now be cut differently.
        spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
        got = numbered.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = sorted((r["file_name"], r["line_no"], r["line"]) for r in lines)
    assert sorted((r.file_name, r.line_no, r.line) for r in got) == want
    assert len({r.line_id for r in got}) == len(got)


def test_render_then_load_round_trip(spark):
    # Made-up ratings rows written as dump text and loaded back.
    rows = [("t1", 7.5, 10), ("t2", 10.0, 500000), ("t3", 1.0, 5)]
    df = spark.createDataFrame(rows, TITLE_RATINGS)
    folder = tempfile.mkdtemp(prefix="rendered-")
    render_tsv(df).coalesce(1).write.mode("overwrite").text(folder)
    text = [f for f in os.listdir(folder) if f.startswith("part-")][0]
    os.rename(os.path.join(folder, text), os.path.join(folder, "title.ratings.1.tsv"))
    loaded = DumpLoader(read_dump_files(spark, folder + "/*.tsv")).table("title.ratings")
    assert sorted(map(tuple, loaded.collect())) == sorted(rows)
