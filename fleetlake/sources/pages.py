"""Parse saved responses from the paginated position API.

A page is *good* if its HTTP status is below 400 and its body is well-formed JSON whose ``result.records`` is an
array of objects. Bodies are parsed in the JVM, and an invalid field value does not drop its record or page.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from fleetlake import schemas
from fleetlake.functions import built_once
from fleetlake.functions.json_values import as_double, as_text, prefix_string_values
from fleetlake.sources.workspace import materialize

# Record schemas that control how much of each record is materialized.
DECLARED_RECORD_TYPE = (
    f"struct<{', '.join(f'{name}: string' for name in schemas.API_RECORD.names)}>"
)
MAP_RECORD_TYPE = "map<string, string>"
EMPTY_RECORD_TYPE = "struct<>"

GOOD = "good"
FAILED = "failed"
UNREADABLE = "unreadable"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}
_OFFSETS_PER_BLOCK = 10_000


def repartition_pages_if_needed(pages_df: DataFrame) -> DataFrame:
    """Repartition pages across all cores, skipping the shuffle if there are already enough partitions.

    JSON compresses so well that one small input split can take minutes to parse.
    """
    num_cores = pages_df.sparkSession.sparkContext.defaultParallelism
    return (
        pages_df.repartition(num_cores, "page_id")
        if pages_df.rdd.getNumPartitions() < num_cores
        else pages_df
    )


def parse_pages(
    pages_df: DataFrame, record_type: str = DECLARED_RECORD_TYPE
) -> DataFrame:
    """Replace ``body`` with the page's ``outcome`` and, for good pages, its ``records`` and integer ``total``."""
    body = (
        F.col("body")
        if record_type == EMPTY_RECORD_TYPE
        else prefix_string_values("body")
    )
    # The parser stops after the first value, so wrap the body and append an end marker to detect trailing content.
    wrapped = F.concat(F.lit('{"values":['), body, F.lit(',{"end_marker":true}]}'))
    value_type = f"struct<result: struct<records: array<{record_type}>, total: variant>, end_marker: boolean>"
    parsed_df = pages_df.withColumn(
        "body",
        F.from_json(
            wrapped,
            f"values array<{value_type}>, malformed string",
            _STRICT_JSON_OPTIONS,
        ),
    )

    result = F.get("body.values", 0)["result"]
    has_end_marker = F.get("body.values", 1)["end_marker"]
    has_only_objects = F.array_size(F.array_compact(result["records"])) == F.array_size(
        result["records"]
    )
    is_http_success = F.col("http_status") < 400
    is_readable = has_end_marker & F.col("body.malformed").isNull() & has_only_objects
    outcome = (
        F.when(is_http_success & is_readable, GOOD)
        .when(is_http_success, UNREADABLE)
        .otherwise(FAILED)
    )
    is_good = F.col("outcome") == GOOD
    total = F.when(
        F.schema_of_variant(result["total"]) == "BIGINT", result["total"].cast("long")
    )
    return (
        parsed_df.withColumn("outcome", outcome)
        .withColumns(
            {
                "records": F.when(is_good, result["records"]),
                "total": F.when(is_good, total),
            }
        )
        .drop("body")
    )


def explode_records() -> Column:
    """Return a generator expression that explodes good parsed pages into ``record_index`` and ``record``.

    The outcome is checked inside the expression because Catalyst would push an explicit or inferred filter
    below the parser, causing each body to be parsed several times.
    """
    return F.posexplode(F.when(F.col("outcome") == GOOD, F.col("records"))).alias(
        "record_index", "record"
    )


@built_once
def _typed_field(field: StructField) -> Column:
    convert = as_double if field.dataType == DoubleType() else as_text
    return convert(F.col("record")[field.name]).alias(field.name)


def extract_typed_records(parsed_df: DataFrame, *page_columns: str) -> DataFrame:
    """Return one row per record of each good page, with ``page_columns``, ``record_index`` and the schema fields."""
    records_df = parsed_df.select(*page_columns, explode_records())
    return records_df.select(
        *page_columns, "record_index", *map(_typed_field, schemas.API_RECORD)
    )


def find_bad_pages(pages_df: DataFrame) -> DataFrame:
    """Return the pages whose ``outcome`` is ``failed`` (no successful HTTP status) or ``unreadable``."""
    parsed_df = parse_pages(pages_df, EMPTY_RECORD_TYPE)
    bad_outcome = F.explode(F.array_remove(F.array("outcome"), GOOD)).alias("outcome")
    return parsed_df.select(
        "page_id", "poll_id", "page_offset", "fetched_at", "http_status", bad_outcome
    )


def summarize_attempts_by_offset(pages_df: DataFrame) -> DataFrame:
    """Aggregate request attempts by poll and offset; ``good_page_id`` is the latest good page, if any.

    The summary is checkpointed because it is much smaller than the response bodies and is read several times.
    """
    attempt = F.struct("fetched_at", "page_id", "http_status")
    return materialize(
        parse_pages(pages_df, EMPTY_RECORD_TYPE)
        .groupBy("poll_id", "page_offset")
        .agg(
            F.count("*").alias("attempts"),
            F.max(attempt)["http_status"].alias("last_status"),
            F.max(F.when(F.col("outcome") == GOOD, attempt))["page_id"].alias(
                "good_page_id"
            ),
            F.max("total").alias("total"),
            F.min("page_limit").alias("page_limit"),
        )
    )


def find_missing_pages(pages_df: DataFrame) -> DataFrame:
    """Return each poll's offsets that have no good page, whether they failed or were never requested.

    The expected offsets are 0 and every multiple of the page size below the total reported by the poll's pages.
    """
    attempts_df = summarize_attempts_by_offset(pages_df)
    step = F.col("step")
    last_record = F.col("last_record")
    block_start = F.col("block_start")
    polls_df = attempts_df.groupBy("poll_id").agg(
        F.min("page_limit").cast("long").alias("step"),
        (F.greatest(F.max("total"), F.lit(1)) - 1).alias("last_record"),
    )
    # Generate offsets in blocks so that a very large poll is distributed across tasks.
    block_size = step * _OFFSETS_PER_BLOCK
    expected_df = (
        polls_df.withColumn(
            "block_start", F.explode(F.sequence(F.lit(0), last_record, block_size))
        )
        .repartition("poll_id", "block_start")
        .select(
            "poll_id",
            F.explode(
                F.sequence(
                    block_start,
                    F.least(block_start + block_size - 1, last_record),
                    step,
                )
            ).alias("page_offset"),
        )
    )
    return (
        expected_df.join(attempts_df, ["poll_id", "page_offset"], "left")
        .filter(F.col("good_page_id").isNull())
        .select(
            "poll_id",
            "page_offset",
            F.coalesce("attempts", F.lit(0)).alias("attempts"),
            "last_status",
        )
    )
