"""DataFrame utilities shared by the text operators."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.sources.folders import Folder
from fleetlake.sources.workspace import new_scratch_path, get_app_checkpoint_dir

Materializer = Callable[[DataFrame], DataFrame]

BATCH_BYTES = 4 * 2**20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def null_to_empty(col_name: str) -> Column:
    """Return a string column with nulls replaced by the empty string."""
    return F.coalesce(F.col(col_name), F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once even if ``body`` uses it repeatedly or in a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def explode_range(count_col: str) -> Column:
    """Generate one row per integer from 0 (inclusive) to the value of ``count_col`` (exclusive)."""
    return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))


def temp_column_name() -> str:
    """Return a unique temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, replacing columns of the same name."""
    temp_col = temp_column_name()
    rows = rows.withColumn(temp_col, struct)
    return rows.withColumns(
        {name: F.col(temp_col)[name] for name in rows.schema[temp_col].dataType.names}
    ).drop(temp_col)


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of ``text`` in bytes, which operators use to choose block and shard counts."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size at ``BATCH_BYTES``. This does not affect results.

    The operators allocate arrays about 20 times the size of a batch's text, so this limit bounds task memory.
    """
    if spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch() > BATCH_BYTES:
        spark.conf.set(_BATCH_BYTES_CONF, str(BATCH_BYTES))


def batch_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF that receives batches of bounded size."""
    limit_arrow_batch_size(spark)
    # Mark the UDF nondeterministic, or Spark would inline it into every filter on its result and evaluate it twice.
    return F.arrow_udf(lambda *arrays: func(*arrays), return_type).asNondeterministic()


def _materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    prev_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, prev_setting)
    return spark.read.schema(rows.schema).parquet(path)


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage so they survive executor loss, and clean up upstream shuffle files."""
    return _materialize_to_parquet(rows, new_scratch_path(rows.sparkSession, "corpus"))


@contextmanager
def interim_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer like ``stored`` whose tables are deleted when the ``with`` block exits successfully."""
    with Folder(
        spark, get_app_checkpoint_dir(spark)
    ).subfolder_until_success() as folder:
        yield lambda rows: _materialize_to_parquet(
            rows, f"{folder.path}/{uuid.uuid4().hex}"
        )
