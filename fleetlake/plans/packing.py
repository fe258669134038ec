"""Compact the small files that frequent loads create in the Silver layer.

Every batch adds a file to each daily partition it touches, about 290 a day with a five-minute trigger. Each compacted
file covers one time range, so a scan of a few hours can skip files by their statistics and a correction rewrites one.

Bronze is never compacted, because streams and ``load_counts`` track its files by name.
"""

import logging
import math
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from fleetlake.sources.lake import Lake
from fleetlake.sources.table import Partition, Table

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 2**20

_TIME_SORT_COLUMNS = ("timestamp_posicao", "id_veiculo")
_SORT_COLUMNS_BY_TABLE = {
    "silver": _TIME_SORT_COLUMNS,
    "quarantine": _TIME_SORT_COLUMNS,
    "speed_outliers": _TIME_SORT_COLUMNS,
    "load_counts": ("load_id",),
}


class FileCompactionResult(NamedTuple):
    """File compaction metrics for one partition."""

    partition: Partition
    files_before: int
    files_after: int
    bytes_read: int


def compact_table_files(
    table: Table,
    sort_columns: Sequence[str],
    file_bytes: int = TARGET_FILE_BYTES,
    since: date | None = None,
) -> list[FileCompactionResult]:
    """Compact small files into files of about ``file_bytes``, in each partition that has more than one.

    Only files under a quarter of that size are read, so repeated runs rewrite a row just a few times. Files of days
    before ``since`` are not listed. Each partition is committed separately, so an interrupted run keeps its progress.
    """
    table.recover()
    results = []
    for partition in table.partitions():
        if since and partition and date.fromisoformat(partition) < since:
            continue
        sizes = table.file_sizes(partition)
        small_files = sorted(
            name for name, size in sizes.items() if 4 * size < file_bytes
        )
        if len(small_files) > 1:
            total_bytes = sum(sizes[name] for name in small_files)
            table.rearrange(
                partition,
                small_files,
                math.ceil(total_bytes / file_bytes),
                sort_columns,
            )
            results.append(
                FileCompactionResult(
                    partition, len(sizes), len(table.file_sizes(partition)), total_bytes
                )
            )
            log.info("packed %s: %s", table.path, results[-1])
    return results


def compact_silver_files(
    lake: Lake, file_bytes: int = TARGET_FILE_BYTES, since: date | None = None
) -> dict[str, list[FileCompactionResult]]:
    """Compact the files of Silver, its reject tables and its load counts. No rows change, so Gold needs no refresh.

    Like any other writer, this must not run while a load or a stream is writing these tables.
    """
    return {
        name: compact_table_files(getattr(lake, name), sort_columns, file_bytes, since)
        for name, sort_columns in _SORT_COLUMNS_BY_TABLE.items()
    }
