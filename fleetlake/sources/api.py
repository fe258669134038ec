"""Poll the paginated position API from the executors."""

import http.client
import logging
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake import schemas
from fleetlake.config import ApiSettings
from fleetlake.functions.clock import utc_date
from fleetlake.sources.pages import find_missing_pages
from fleetlake.sources.table import Table, collect_partition_values

log = logging.getLogger(__name__)

# Takes a URL and a timeout in seconds; returns (status, body), or (None, None) if there is no response.
HttpGet = Callable[[str, float], tuple[int | None, str | None]]


class IncompletePollError(RuntimeError):
    """Some pages could not be fetched. Polling again with the same poll ID retries only the missing pages."""


def http_get(url: str, timeout_s: float) -> tuple[int | None, str | None]:
    """Send a GET request. Failures are returned rather than raised, so they can be saved and retried."""
    try:
        try:
            response = urllib.request.urlopen(url, timeout=timeout_s)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read().decode("utf-8", errors="replace")
    except (OSError, http.client.HTTPException):
        return None, None


def build_page_url(api: ApiSettings, offset: int) -> str:
    """Build the URL of the page that starts at record ``offset``."""
    query = urllib.parse.urlencode(
        {"resource_id": api.resource_id, "limit": api.page_size, "offset": offset}
    )
    return f"{api.url}?{query}"


def fetch_pages(
    pending_pages: DataFrame, api: ApiSettings, get: HttpGet = http_get
) -> DataFrame:
    """Fetch each ``poll_id`` and ``page_offset`` in ``pending_pages``, where ``attempts`` counts previous requests.

    At most ``api.connections`` tasks call the API concurrently, and each holds one response body at a time.
    """

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for request in batch.to_dict("records"):
                status, body = get(
                    build_page_url(api, request["page_offset"]), api.timeout_s
                )
                response = {
                    "fetched_at": pd.Timestamp.now("UTC"),
                    "http_status": status,
                    "body": body,
                }
                yield pd.DataFrame([request | response])

    requests = pending_pages.select(
        F.xxhash64("poll_id", "page_offset", "attempts").alias("page_id"),
        "poll_id",
        "page_offset",
        F.lit(api.page_size).alias("page_limit"),
    )
    return requests.repartition(api.connections, "page_offset").mapInPandas(
        fetch_partition, schemas.API_PAGE
    )


def poll(
    saved: Table,
    api: ApiSettings,
    poll_id: int,
    get: HttpGet = http_get,
    resume: bool = True,
) -> DataFrame:
    """Fetch all API pages into the ``saved`` table and return this poll's pages.

    The first page reports the total record count; each later pass requests the missing pages. Responses are saved
    before the next pass, so an interrupted poll resumes where it stopped. The table is scanned once for existing
    pages; ``resume=False`` skips that scan for a new poll ID. Each pass reads only this poll's date partitions.
    """
    saved.recover()
    is_current_poll = F.col("poll_id") == poll_id
    initial_versions = saved.versions()
    existing_dates = (
        collect_partition_values(saved.read().where(is_current_poll), "fetch_date")
        if resume
        else []
    )

    def read_poll_pages() -> DataFrame:
        written_dates = [
            date
            for date, version in saved.versions().items()
            if initial_versions.get(date) != version
        ]
        return (
            saved.read([*existing_dates, *written_dates])
            .where(is_current_poll)
            .select(schemas.API_PAGE.names)
        )

    zero = F.lit(0).cast("long")
    first_page = saved.spark.range(1).select(
        F.lit(poll_id).cast("long").alias("poll_id"),
        zero.alias("page_offset"),
        zero.alias("attempts"),
    )
    pending_pages = (
        first_page
        if read_poll_pages().isEmpty()
        else find_missing_pages(read_poll_pages())
    )
    failed_passes = 0
    while True:
        saved.append(
            fetch_pages(pending_pages, api, get).withColumn(
                "fetch_date", utc_date("fetched_at")
            )
        )
        pending_pages = find_missing_pages(read_poll_pages())
        missing_count, failed_count = pending_pages.agg(
            F.count("*"), F.count_if(F.col("attempts") > 0)
        ).first()
        if not missing_count:
            return read_poll_pages()
        if failed_count:
            failed_passes += 1
            if failed_passes >= api.attempts:
                raise IncompletePollError(
                    f"poll {poll_id} still lacks {missing_count} pages"
                )
            log.warning(
                "poll %s: %d pages failed and are asked for again",
                poll_id,
                failed_count,
            )
            time.sleep(api.retry_pause_s * 2 ** (failed_passes - 1))
        else:
            failed_passes = 0
