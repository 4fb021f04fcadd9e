"""Live jobs over arriving feed files.

Sources are folders that receive new Parquet files of one dataset; each job
reads them as an unbounded stream with the dataset's fixed schema. Progress
lives in the checkpoint folder, so a job stopped at any point resumes where
it left off with no row lost or counted twice. Redelivered copies are
removed with streaming deduplication, whose state (every key seen) lives in
the state store -- RocksDB when the session uses the recommended settings --
partitioned by key across executors. No watermark drops late rows: late
laps are facts, not noise.

Every job has a ``start_*`` form returning the running query (for a
scheduled or continuous trigger) and a plain form that processes everything
available, stops, and returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paddock.plans.datasets import SPECS
from paddock.sources.lake import read_snapshot, write_snapshot
from paddock.sources.schemas import RAW_SCHEMAS
from paddock.streaming.keyed_table import read_current, upsert_into
from paddock.versions import live_folder


def feed_stream(spark: SparkSession, source_dir: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving Parquet files of one raw dataset as a stream."""
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _trigger(writer, processing_time: str | None):
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer.trigger(availableNow=True)


def _keyed_query(updates: DataFrame, keys: list[str], table_path: str, checkpoint_path: str, name: str,
                 processing_time: str | None) -> StreamingQuery:
    writer = (updates.writeStream.queryName(name).outputMode("update")
              .foreachBatch(upsert_into(table_path, keys))
              .option("checkpointLocation", checkpoint_path))
    return _trigger(writer, processing_time).start()


# --- continuous load of lap times ---------------------------------------------

LAP_KEY = ["race_id", "driver_id", "lap"]


def append_new_laps(batch: DataFrame, table_path: str, data_source: str) -> None:
    """Append the laps of a batch that the processed lap_times table lacks.

    The table is the one that batch loads replace, so either kind of load may
    follow the other, and a batch replayed after a stop adds nothing again.
    Only the keys of the races in the batch are compared.
    """
    spark = batch.sparkSession
    rows = batch.select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "lap",
                        "position", "time", "milliseconds").dropDuplicates(LAP_KEY)
    folder = live_folder(spark, table_path)
    if folder:
        races = rows.select("race_id").distinct()
        held = read_snapshot(spark, table_path, SPECS["lap_times"].schema)
        rows = rows.join(held.join(races, "race_id", "left_semi").select(*LAP_KEY), LAP_KEY, "left_anti")
    rows = (rows.withColumn("ingestion_date", F.current_timestamp()).withColumn("data_source", F.lit(data_source))
            .select(*SPECS["lap_times"].schema.names))
    if folder:
        rows.write.mode("append").parquet(folder)
    else:
        write_snapshot(rows, table_path)


def start_lap_times_ingest(spark: SparkSession, source_dir: str, table_path: str,
                           checkpoint_path: str, data_source: str = "",
                           max_files_per_trigger: int | None = None,
                           processing_time: str | None = None) -> StreamingQuery:
    """Append only new distinct lap rows to the processed lap_times table."""
    laps = feed_stream(spark, source_dir, "lap_times", max_files_per_trigger)
    writer = (laps.writeStream.queryName("lap_times_ingest").outputMode("append")
              .foreachBatch(lambda batch, _: append_new_laps(batch, table_path, data_source))
              .option("checkpointLocation", checkpoint_path))
    return _trigger(writer, processing_time).start()


def lap_times_ingest(spark: SparkSession, source_dir: str, table_path: str,
                     checkpoint_path: str, data_source: str = "",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    start_lap_times_ingest(spark, source_dir, table_path, checkpoint_path, data_source,
                           max_files_per_trigger).awaitTermination()
    columns = [*LAP_KEY, "position", "time", "milliseconds", "data_source", "ingestion_date"]
    return read_snapshot(spark, table_path, SPECS["lap_times"].schema).select(*columns)


# --- live timing board ----------------------------------------------------------

def latest_positions(laps: DataFrame) -> DataFrame:
    """Per race and driver: the highest lap seen and the position on it.

    ``max_by`` keeps the position of the highest lap, so a late row for an
    earlier lap never replaces a later one, whatever the arrival order.
    """
    return laps.groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id")) \
        .agg(F.max("lap").alias("last_lap"), F.max_by("position", "lap").alias("position"))


def start_live_positions(spark: SparkSession, source_dir: str, table_path: str,
                         checkpoint_path: str, max_files_per_trigger: int | None = None,
                         processing_time: str | None = None) -> StreamingQuery:
    laps = feed_stream(spark, source_dir, "lap_times", max_files_per_trigger)
    return _keyed_query(latest_positions(laps), ["race_id", "driver_id"], table_path, checkpoint_path,
                        "live_positions", processing_time)


def live_positions(spark: SparkSession, source_dir: str, table_path: str,
                   checkpoint_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    start_live_positions(spark, source_dir, table_path, checkpoint_path,
                         max_files_per_trigger).awaitTermination()
    board = latest_positions(feed_stream(spark, source_dir, "lap_times"))
    return read_current(spark, table_path, board.schema, ["race_id", "driver_id"])


# --- running fastest lap ------------------------------------------------------------

def fastest_so_far(laps: DataFrame) -> DataFrame:
    """Per race: the smallest lap time seen and every delivered row counted."""
    return laps.groupBy(F.col("raceId").alias("race_id")).agg(
        F.min("milliseconds").alias("best_ms"), F.count(F.lit(1)).alias("rows_seen"))


def start_running_fastest_lap(spark: SparkSession, source_dir: str, table_path: str,
                              checkpoint_path: str, max_files_per_trigger: int | None = None,
                              processing_time: str | None = None) -> StreamingQuery:
    laps = feed_stream(spark, source_dir, "lap_times", max_files_per_trigger)
    return _keyed_query(fastest_so_far(laps), ["race_id"], table_path, checkpoint_path,
                        "running_fastest_lap", processing_time)


def running_fastest_lap(spark: SparkSession, source_dir: str, table_path: str,
                        checkpoint_path: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    start_running_fastest_lap(spark, source_dir, table_path, checkpoint_path,
                              max_files_per_trigger).awaitTermination()
    board = fastest_so_far(feed_stream(spark, source_dir, "lap_times"))
    return read_current(spark, table_path, board.schema, ["race_id"])


# --- live driver standings ------------------------------------------------------------

def season_totals(results: DataFrame, races: DataFrame) -> DataFrame:
    """Season points and wins per driver id from arriving results.

    Copies (same resultId) are dropped with state, so a copy arriving in a
    later batch is not counted again; a stream-static join keeps results of
    known races and takes the season from the race.
    """
    unique = results.dropDuplicates(["resultId"])
    seasons = races.select(F.col("raceId").alias("_race_id"), F.col("year").alias("race_year"))
    known = unique.join(seasons, unique.raceId == seasons._race_id, "inner")
    return known.groupBy("race_year", F.col("driverId").alias("driver_id")).agg(
        F.sum("points").alias("total_points"),
        F.count_if(F.col("position") == 1).alias("wins"))


def start_live_driver_standings(spark: SparkSession, source_dir: str, races: DataFrame,
                                table_path: str, checkpoint_path: str,
                                max_files_per_trigger: int | None = None,
                                processing_time: str | None = None) -> StreamingQuery:
    results = feed_stream(spark, source_dir, "results", max_files_per_trigger)
    return _keyed_query(season_totals(results, races), ["race_year", "driver_id"], table_path, checkpoint_path,
                        "live_driver_standings", processing_time)


def live_driver_standings(spark: SparkSession, source_dir: str, races: DataFrame,
                          table_path: str, checkpoint_path: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    start_live_driver_standings(spark, source_dir, races, table_path, checkpoint_path,
                                max_files_per_trigger).awaitTermination()
    board = season_totals(feed_stream(spark, source_dir, "results"), races)
    return read_current(spark, table_path, board.schema, ["race_year", "driver_id"])


# --- live pit-stop counts ---------------------------------------------------------------

def stop_counts(stops: DataFrame) -> DataFrame:
    """Per race: distinct (driver, stop) pairs and their mean duration."""
    unique = stops.dropDuplicates(["raceId", "driverId", "stop"])
    return unique.groupBy(F.col("raceId").alias("race_id")).agg(
        F.count(F.lit(1)).alias("stops"), F.avg("milliseconds").alias("mean_ms"))


def start_pit_stop_counts(spark: SparkSession, source_dir: str, table_path: str,
                          checkpoint_path: str, max_files_per_trigger: int | None = None,
                          processing_time: str | None = None) -> StreamingQuery:
    stops = feed_stream(spark, source_dir, "pit_stops", max_files_per_trigger)
    return _keyed_query(stop_counts(stops), ["race_id"], table_path, checkpoint_path,
                        "pit_stop_counts", processing_time)


def pit_stop_counts(spark: SparkSession, source_dir: str, table_path: str,
                    checkpoint_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    start_pit_stop_counts(spark, source_dir, table_path, checkpoint_path,
                          max_files_per_trigger).awaitTermination()
    board = stop_counts(feed_stream(spark, source_dir, "pit_stops"))
    return read_current(spark, table_path, board.schema, ["race_id"])


# --- live pit board: places lost -----------------------------------------------------------

STOP_KEY = ["race_id", "driver_id", "stop"]


def places_around_stops(stops: DataFrame, laps: DataFrame) -> DataFrame:
    """Each pit stop with the driver's position on the lap before and the lap after.

    State is one row for each driver in a race: the stops made and the laps
    driven, each lap and its position in one number. Stops and laps thus meet
    whichever arrives first, and a copy changes nothing.
    """
    entry = [F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id")]
    made = stops.select(*entry, F.struct("stop", "lap").alias("made"), F.lit(None).cast("long").alias("driven"))
    driven = F.shiftleft(F.col("lap").cast("long"), 32).bitwiseOR(F.col("position").cast("long").bitwiseAND(F.lit(0xFFFFFFFF)))
    seen = laps.select(*entry, F.lit(None).cast(made.schema["made"].dataType).alias("made"), driven.alias("driven"))
    drives = (made.unionByName(seen).groupBy("race_id", "driver_id")
              .agg(F.collect_set("made").alias("stops"), F.collect_set("driven").alias("laps")))

    def position(lap: Column) -> Column:
        found = F.array_max(F.filter("laps", lambda driven: F.shiftright(driven, 32) == lap))
        return F.shiftright(F.shiftleft(found, 32), 32).cast("int")

    around = drives.select("race_id", "driver_id", "laps", F.inline("stops")).select(
        "race_id", "driver_id", "stop", "lap", position(F.col("lap") - 1).alias("position_before"),
        position(F.col("lap") + 1).alias("position_after"))
    return around.withColumn("places_lost", F.col("position_after") - F.col("position_before"))


def start_pit_places(spark: SparkSession, stops_dir: str, laps_dir: str, table_path: str, checkpoint_path: str,
                     max_files_per_trigger: int | None = None, processing_time: str | None = None) -> StreamingQuery:
    board = places_around_stops(feed_stream(spark, stops_dir, "pit_stops", max_files_per_trigger),
                                feed_stream(spark, laps_dir, "lap_times", max_files_per_trigger))
    return _keyed_query(board, STOP_KEY, table_path, checkpoint_path, "pit_places", processing_time)


def pit_places(spark: SparkSession, stops_dir: str, laps_dir: str, table_path: str, checkpoint_path: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    start_pit_places(spark, stops_dir, laps_dir, table_path, checkpoint_path, max_files_per_trigger).awaitTermination()
    board = places_around_stops(feed_stream(spark, stops_dir, "pit_stops"), feed_stream(spark, laps_dir, "lap_times"))
    return read_current(spark, table_path, board.schema, STOP_KEY)
