"""Weekly case counts kept current while extract rows arrive as a stream.

Both extract families are read as file streams, landed and stacked exactly
as in batch, joined to the (static, size-checked) lookups, and counted per
(onset year, onset week).  There is no watermark: a row that arrives late
for a past week still counts, and the aggregation state stays small because
its keys are bounded by the study years times 53 weeks.  Each micro-batch
rewrites the whole, small result table, so re-running a batch after a stop
gives the same table, and the checkpoint makes a restart continue with the
rows not yet counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arbowatch.plans import cases as case_plans
from arbowatch.plans.trends import STUDY_YEARS, weekly_counts
from arbowatch.sources.files import stream_delimited
from arbowatch.sources.lookups import load_facilities, load_municipalities
from arbowatch.sources.tables import FACILITIES, LEGACY_EXTRACTS, MUNICIPALITIES, RECENT_EXTRACTS, read_table, table_path


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table (one file or a folder of files) read as a file stream.

    Files count however old they are when they arrive.  A file source wants a
    folder or a pattern, so a single file is given as a pattern that only its
    own name fits.
    """
    table, path = read_table(spark, data_dir, name), table_path(data_dir, name)
    if any(f.rstrip("/").endswith(f"/{name}.parquet") for f in table.inputFiles()):
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(table.schema).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def weekly_counts_stream_plan(legacy: DataFrame, recent: DataFrame, municipalities_raw: DataFrame,
                              facilities_raw: DataFrame, years=STUDY_YEARS) -> DataFrame:
    """Streaming aggregation of state cases per (onset year, onset week)."""
    unified = case_plans.landed_extracts(legacy, recent)
    joined = case_plans.attach_lookups(
        case_plans.state_cases(unified), load_municipalities(municipalities_raw), load_facilities(facilities_raw)
    )
    return weekly_counts(case_plans.derive_fields(joined), years)


def save_counts(counts: DataFrame, path: str) -> None:
    """Replace the table at ``path`` by one file of counts, summed in many tasks and gathered only then."""
    counts.repartition(1).write.mode("overwrite").parquet(path)


def run_weekly_counts_stream(spark: SparkSession, data_dir: str, output_dir: str,
                             max_files_per_trigger: int | None = None,
                             recent_delimited_dir: str | None = None) -> DataFrame:
    """Process every extract row that has arrived, then return the current counts.

    ``output_dir`` holds the checkpoint and the result table; running again
    after new files arrive (or after a stop) counts only the new rows.  With
    ``recent_delimited_dir`` the newer extracts arrive there as delimited
    files in ``extract_year=YYYY`` folders (with the columns of the recent
    table) instead of as a Parquet table.
    """
    if recent_delimited_dir:
        columns = read_table(spark, data_dir, RECENT_EXTRACTS).columns
        recent = stream_delimited(spark, recent_delimited_dir, columns, max_files_per_trigger=max_files_per_trigger)
    else:
        recent = stream_table(spark, data_dir, RECENT_EXTRACTS, max_files_per_trigger)
    counts = weekly_counts_stream_plan(
        stream_table(spark, data_dir, LEGACY_EXTRACTS, max_files_per_trigger),
        recent,
        read_table(spark, data_dir, MUNICIPALITIES),
        read_table(spark, data_dir, FACILITIES),
    )
    result_path = f"{output_dir.rstrip('/')}/counts"

    query = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{output_dir.rstrip('/')}/checkpoint")
        .foreachBatch(lambda batch, _epoch: save_counts(batch, result_path))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.parquet(result_path).select("onset_year", "onset_week", "cases")
