"""Structured Streaming over arriving dump files.

Dump files land in a folder as Parquet files of dump lines
``(line_id, file_name, line_no, line)``; each landed file holds whole dump files,
so every micro-batch sees every line of the dump files it contains and can judge
them whole before writing anything. Progress is the stream's checkpoint and the table
that each job keeps: a load writes a batch's new files once, and a batch replayed after a
stop finds them judged. A batch costs what its own files cost:

* title ingest appends the rows of accepted files;
* the ratings upsert appends the latest rating of each title in the batch; reading takes
  the latest over all batches, by (file number, line), so late files lose to newer ones;
* genre runtime statistics append partial aggregates, combined when read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marquee.functions.columns import mean32
from marquee.plans.dumps import latest_ratings
from marquee.schemas import DUMP_LINES
from marquee.sources import ingest

LATEST_SCHEMA = T.StructType([
    T.StructField("tconst", T.StringType()),
    T.StructField("averageRating", T.FloatType()),
    T.StructField("numVotes", T.IntegerType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
])

PARTIALS_SCHEMA = T.StructType([
    T.StructField("genre", T.StringType()),
    T.StructField("total", T.LongType()),
    T.StructField("n", T.LongType()),
    T.StructField("min_runtime", T.IntegerType()),
    T.StructField("max_runtime", T.IntegerType()),
])


def read_dump_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as a stream of dump lines."""
    reader = spark.readStream.schema(DUMP_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(landing_dir)


def _start(stream: DataFrame, handler, checkpoint_path: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


# --- title ingest -----------------------------------------------------------------


def start_title_ingest(spark: SparkSession, landing_dir: str, table_path: str, checkpoint_path: str, *,
                       available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append each accepted title.basics file of the landing folder to a typed table once."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        ingest.load_new_files(batch.sparkSession, batch, "title.basics", table_path)

    return _start(read_dump_stream(spark, landing_dir, max_files_per_trigger), handle, checkpoint_path,
                  available_now)


def title_table(spark: SparkSession, table_path: str) -> DataFrame:
    return ingest.read_typed_table(spark, table_path, "title.basics")


# --- ratings upsert ---------------------------------------------------------------


def start_ratings_upsert(spark: SparkSession, landing_dir: str, table_path: str, checkpoint_path: str, *,
                         available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the latest rating of each title, taking in every accepted ratings file as it lands."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        ingest.load_new_files(batch.sparkSession, batch, "title.ratings", table_path, keep=latest_ratings)

    return _start(read_dump_stream(spark, landing_dir, max_files_per_trigger), handle, checkpoint_path,
                  available_now)


def latest_table(spark: SparkSession, table_path: str) -> DataFrame:
    return latest_ratings(ingest.read_rows(spark, table_path, LATEST_SCHEMA))


# --- running genre statistics -----------------------------------------------------


def genre_partials(title_rows: DataFrame) -> DataFrame:
    """Per genre: exact runtime sum, count, minimum and maximum."""
    rows = title_rows.where(F.col("runtimeMinutes").isNotNull() & F.col("genres").isNotNull())
    g = rows.select(F.explode("genres").alias("genre"), "runtimeMinutes")
    return (g.groupBy("genre")
            .agg(F.sum(F.col("runtimeMinutes").cast("long")).alias("total"), F.count(F.lit(1)).alias("n"),
                 F.min("runtimeMinutes").alias("min_runtime"), F.max("runtimeMinutes").alias("max_runtime")))


def start_genre_runtime_stats(spark: SparkSession, landing_dir: str, state_path: str, checkpoint_path: str, *,
                              available_now: bool = True,
                              max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep partial genre runtime statistics of accepted title.basics files."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        ingest.load_new_files(batch.sparkSession, batch, "title.basics", state_path, keep=genre_partials)

    return _start(read_dump_stream(spark, landing_dir, max_files_per_trigger), handle, checkpoint_path,
                  available_now)


def genre_stats_table(spark: SparkSession, state_path: str) -> DataFrame:
    """Current runtime statistics per genre from the partial ones."""
    partials = ingest.read_rows(spark, state_path, PARTIALS_SCHEMA)
    agg = partials.groupBy("genre").agg(F.sum("total").alias("_t"), F.sum("n").alias("_n"),
                                        F.min("min_runtime").alias("min_runtime"),
                                        F.max("max_runtime").alias("max_runtime"))
    return agg.select("genre", mean32("_t", "_n").alias("avg_runtime"), "min_runtime", "max_runtime")
