"""Track which input partitions a stage has processed so that later runs are incremental."""

from collections.abc import Callable, Mapping

from fleetlake.sources.folders import Folder
from fleetlake.sources.swap import (
    TableTransaction,
    recover_pending_commits,
    read_table_metadata,
)
from fleetlake.sources.table import Partition


def _save_progress(
    progress_dir: Folder, settings: str | None, versions: Mapping[Partition, str]
) -> None:
    with TableTransaction(progress_dir.parent) as txn:
        txn.note(progress_dir, settings=settings, done=list(versions.items()))


def process_changes(
    versions: Mapping[Partition, str],
    progress_dir: Folder,
    settings: object,
    run_stage: Callable[[list[Partition] | None], object],
    from_scratch: bool = False,
) -> list[Partition]:
    """Call ``run_stage`` on the partitions added, removed or modified since its last successful run, and return them.

    ``run_stage`` receives None (full refresh) on the first run, when ``settings`` have changed, or when
    ``from_scratch`` is set. Progress is saved only after it succeeds, so it must be idempotent.
    """
    recover_pending_commits(progress_dir)
    saved_state = read_table_metadata(progress_dir)
    processed = dict(saved_state.get("done", []))
    if saved_state.get("settings") == repr(settings) and not from_scratch:
        changed_partitions = [
            name
            for name in {**processed, **versions}
            if processed.get(name) != versions.get(name)
        ]
        if not changed_partitions:
            return []
        run_stage(changed_partitions)
    elif saved_state or versions:
        changed_partitions = list(versions)
        if saved_state:
            # Reset progress so that an interrupted rebuild is not mistaken for a completed run with the old settings.
            _save_progress(progress_dir, None, {})
        run_stage(None)
    else:
        return []
    _save_progress(progress_dir, repr(settings), versions)
    return changed_partitions
