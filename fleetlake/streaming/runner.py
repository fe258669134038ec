"""Run streaming jobs on file sources and replay stored tables through them."""

import re
from collections.abc import Callable, Iterator, Sequence
from os.path import commonprefix
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from fleetlake.sources.folders import Folder
from fleetlake.sources.inputs import read_with_schema
from fleetlake.sources.workspace import new_scratch_path

StreamingJob = Callable[[DataFrame], DataStreamWriter]

# Keep staged files small so they can be read in parallel, and disable dictionary encoding for faster writes.
_CHUNK_WRITE_OPTIONS = {
    "maxRecordsPerFile": "100000",
    "parquet.enable.dictionary": "false",
}


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files: int | None = None,
    names: str = "*",
) -> DataFrame:
    """Stream Parquet files recursively from ``path``, reading up to ``max_files`` per micro-batch.

    ``names`` is a glob pattern that filters the file names.
    """
    # By default, Spark ignores a file that is a week older than the newest, such as one restored from a backup.
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path, pathGlobFilter=names)


def start(
    writer: DataStreamWriter, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Start or resume a query with trigger interval ``every``, or with the ``availableNow`` trigger if it is unset."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def _glob_for_first_n(names: Sequence[str], n: int) -> str:
    """Build a glob matching the first ``n`` sorted names, using prefixes so its length does not grow with ``n``."""
    if n == len(names):
        return "*"
    prefixes = {name[: len(commonprefix([name, names[n]])) + 1] for name in names[:n]}
    return (
        "{"
        + ",".join(
            re.sub(r"\W", r"\\\g<0>", prefix) + "*" for prefix in sorted(prefixes)
        )
        + "}"
    )


def _stage_input_chunks(
    rows: DataFrame, arrival: str, batches: int, work_dir: Folder
) -> Iterator[tuple[str, str]]:
    """Partition rows by ``arrival`` time range and stage one chunk at a time, yielding the source path and glob."""
    arrival_s = F.coalesce(F.unix_seconds(F.col(arrival).cast("timestamp")), F.lit(0))
    probabilities = [index / batches for index in range(1, batches)]
    boundaries = (
        rows.select(arrival_s.alias("second"))
        .distinct()
        .approxQuantile("second", probabilities, 0.01)
    )
    batch_index = sum(
        ((arrival_s > boundary).cast("int") for boundary in boundaries), F.lit(0)
    )
    staging_dir = work_dir / "waiting"
    input_dir = (work_dir / "inbox").create()
    rows.withColumn("batch", batch_index).write.options(
        **_CHUNK_WRITE_OPTIONS
    ).partitionBy("batch").parquet(staging_dir.path)
    for name in staging_dir.names():
        if name.startswith("batch="):
            (staging_dir / name).move_to(input_dir / name)
            yield input_dir.path, "*"


def replay(
    spark: SparkSession,
    path: str,
    schema: StructType,
    arrival: str,
    job: StreamingJob,
    batches: int = 3,
) -> None:
    """Replay a stored table through a streaming job in ``batches`` runs, resuming from the checkpoint between runs.

    Files are streamed in place, with a wider glob on each run. A file cannot be split across batches, so a table
    with fewer files than batches is first rewritten into chunks by ``arrival`` time.
    """
    df = read_with_schema(spark, path, schema)
    work_dir = Folder(spark, new_scratch_path(spark, "stream"))
    file_names = sorted({unquote(file.rpartition("/")[2]) for file in df.inputFiles()})
    if len(file_names) >= batches:
        batch_inputs = (
            (
                path,
                _glob_for_first_n(file_names, len(file_names) * (index + 1) // batches),
            )
            for index in range(batches)
        )
    else:
        batch_inputs = _stage_input_chunks(df, arrival, batches, work_dir)
    for source, pattern in batch_inputs:
        start(
            job(read_file_stream(spark, source, schema, names=pattern)),
            f"{work_dir.path}/checkpoint",
        ).awaitTermination()
