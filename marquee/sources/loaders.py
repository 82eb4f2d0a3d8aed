"""Loading typed records from dump lines, whole files at a time.

A file is accepted only when every one of its lines is valid. The verdict per file
is a small table (one row per file), checkpointed to the shared folder so it is
computed once and survives executor loss; the typed rows are then the lines of
accepted files, semi-joined to that table, broadcast when its size allows.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.columns import file_kind
from marquee.operators.joins import join_bounded
from marquee.schemas import LAYOUTS
from marquee.session import checkpoint_dir, scratch_path
from marquee.sources.dump import dump_file_status, typed_lines

log = logging.getLogger(__name__)


def materialize(df: DataFrame) -> DataFrame:
    """Write an intermediate result to the shared checkpoint folder and cut its lineage.

    The plan is persisted while it is checkpointed: a reliable checkpoint writes in
    a job of its own, which would otherwise compute the plan a second time.
    """
    checkpoint_dir(df.sparkSession)
    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return held.checkpoint(eager=True)
    finally:
        held.unpersist()


def file_verdicts(dump_lines: DataFrame, kinds: list[str] | None = None) -> DataFrame:
    """Per-file status (as ``dump_file_status``) of the files of the given kinds."""
    lines = dump_lines
    if kinds is not None:
        lines = lines.where(file_kind("file_name").isin(list(kinds)))
    return dump_file_status(lines)


class DumpLoader:
    """Typed tables of the accepted dump files of a set of lines.

    The verdict table is computed once per loader and shared by every kind it loads.
    """

    def __init__(self, dump_lines: DataFrame, kinds: list[str] | None = None):
        self.dump_lines = dump_lines
        self.kinds = list(kinds) if kinds is not None else list(LAYOUTS)
        self._verdicts: DataFrame | None = None

    @property
    def verdicts(self) -> DataFrame:
        if self._verdicts is None:
            self._verdicts = materialize(file_verdicts(self.dump_lines, self.kinds))
        return self._verdicts

    def accepted_files(self, kind: str) -> DataFrame:
        return self.verdicts.where(F.col("accepted") & (F.col("kind") == F.lit(kind))).select("file_name")

    def rejected_files(self) -> DataFrame:
        """Files holding an invalid line, with where they first fail."""
        return (self.verdicts.where(~F.col("accepted"))
                .select("file_name", "kind", "line_count", "invalid_lines", "first_invalid_line_no"))

    def report_rejected(self) -> int:
        """Write the list of rejected files to the shared folder and log where; returns how many there are."""
        rejected = self.rejected_files()
        n = rejected.count()
        if n:
            path = scratch_path(self.dump_lines.sparkSession, "rejected-files")
            rejected.write.parquet(path)
            log.warning("%d dump files hold invalid lines and are left out; they are listed in %s", n, path)
        return n

    def load(self, kind: str) -> DataFrame:
        """Typed rows ``file_name, line_no, <layout columns>`` of accepted files of one kind."""
        if kind not in self.kinds:
            raise ValueError(f"kind {kind!r} is not loaded by this loader")
        lines = self.dump_lines.where(file_kind("file_name") == F.lit(kind))
        accepted = join_bounded(lines, self.accepted_files(kind), "file_name", "left_semi")
        return typed_lines(accepted, kind)

    def table(self, kind: str) -> DataFrame:
        """The typed rows without their file position, as a catalogue table."""
        layout = LAYOUTS[kind]
        return self.load(kind).select(*[f.name for f in layout.schema.fields])
