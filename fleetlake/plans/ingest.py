"""Ingest API pages into Bronze."""

import logging
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from fleetlake import schemas
from fleetlake.functions.clock import format_time, ingestion_date, parse_time, utc_date
from fleetlake.operators.joins import broadcast_if_small
from fleetlake.sources.pages import (
    FAILED,
    GOOD,
    UNREADABLE,
    summarize_attempts_by_offset,
    parse_pages,
    extract_typed_records,
)
from fleetlake.sources.table import Table, collect_partition_values

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestReport:
    """Counts of new pages by outcome, and the number of records written."""

    good_pages: int = 0
    failed_pages: int = 0
    unreadable_pages: int = 0
    records: int = 0


class PolledRecords(NamedTuple):
    """The records of entire polls, and the offsets for which no request succeeded."""

    records: DataFrame
    failed_offsets: DataFrame


def _filter_new_pages(pages: DataFrame, bronze: Table) -> DataFrame:
    """Drop pages that are already in Bronze, scanning only the partitions for their fetch dates."""
    bronze.recover()
    if not bronze.partitions():
        return pages
    ingested_pages = bronze.read(
        collect_partition_values(pages, utc_date("fetched_at"))
    ).filter(F.col("record_index") == 0)
    return pages.join(ingested_pages.select("page_id"), "page_id", "left_anti")


def ingest_pages(pages: DataFrame, bronze: Table) -> IngestReport:
    """Append every record of the good pages to Bronze, typed but otherwise as received.

    Each row keeps its ``page_id``, and pages that were already ingested are skipped. A page's records are
    written to a single file, so an interruption never leaves a page partially ingested.
    """
    observation = Observation()
    outcome_counts = [
        F.count_if(F.col("outcome") == name).alias(f"{name}_pages")
        for name in (GOOD, FAILED, UNREADABLE)
    ]
    parsed = parse_pages(_filter_new_pages(pages, bronze)).observe(
        observation, *outcome_counts
    )
    records = extract_typed_records(parsed, "page_id", "fetched_at").withColumnRenamed(
        "fetched_at", "data_ingestao"
    )
    record_count = bronze.append(records.select("*", ingestion_date()))

    report = IngestReport(records=record_count, **observation.get)
    has_bad_pages = report.failed_pages or report.unreadable_pages
    log.log(
        logging.WARNING if has_bad_pages else logging.INFO,
        "ingest into %s: %s",
        bronze.path,
        report,
    )
    return report


def ingest_positions(positions: DataFrame, bronze: Table) -> int:
    """Append positions to Bronze from a tabular source, such as an export, instead of API pages."""
    timestamp = F.col("timestamp_posicao")
    if positions.schema["timestamp_posicao"].dataType == TimestampType():
        timestamp = format_time(timestamp)
    metadata_columns = {
        "page_id": F.lit(None),
        "record_index": F.lit(None),
        "data_particao": ingestion_date(),
    }
    return bronze.append(
        positions.withColumns(
            {**metadata_columns, "timestamp_posicao": timestamp.cast("string")}
        )
    )


def read_polls(pages: DataFrame) -> PolledRecords:
    """Read each poll's records from the latest good page per offset, with timestamps parsed.

    Only the few retried offsets need deduplication. Their page ids are selected separately and joined
    back, which avoids shuffling the page bodies.
    """
    offsets = summarize_attempts_by_offset(pages)
    retried_offsets = offsets.filter(F.col("attempts") > 1).select(
        "poll_id", "page_offset", "good_page_id"
    )
    selected_pages = pages.join(
        broadcast_if_small(retried_offsets), ["poll_id", "page_offset"], "left"
    ).filter(F.coalesce("good_page_id", "page_id") == F.col("page_id"))
    records = (
        extract_typed_records(
            parse_pages(selected_pages), "poll_id", "page_id", "page_offset"
        )
        .withColumn("record_no", F.col("page_offset") + F.col("record_index"))
        .withColumn("timestamp_posicao", parse_time("timestamp_posicao"))
        .select("poll_id", "page_id", "record_no", *schemas.API_RECORD.names)
    )
    failed_offsets = offsets.filter(F.col("good_page_id").isNull())
    return PolledRecords(
        records,
        failed_offsets.select("poll_id", "page_offset", "attempts", "last_status"),
    )
