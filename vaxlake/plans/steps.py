"""Apply changes to stored tables in numbered steps that can be resumed after an interruption."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from vaxlake.sources.lake import Lake, Table

_REBUILD_MARKER_TEMPLATE = "_rebuilding_{}"


def run_step(
    lake: Lake,
    changes_table: Table,
    log_table: Table,
    find_changes: Callable[[int], DataFrame],
    apply_changes: Callable[[int, DataFrame], DataFrame],
) -> int:
    """Persist the output of `find_changes`, apply it, and log the result of `apply_changes`.

    Changes are detected by comparing against the tables they modify, so they can't be recomputed
    after a partial write. Persisted changes without a log entry therefore indicate an interrupted
    step, which is replayed first. `apply_changes` must be idempotent.
    Returns the new step number.
    """

    def apply_and_log(step: int) -> None:
        lake.write_partition(
            log_table,
            step,
            apply_changes(step, lake.read_partition(changes_table, step)),
        )

    step = lake.last_partition(log_table) + 1
    if lake.folder(log_table).holds(_REBUILD_MARKER_TEMPLATE.format(step)):
        raise RuntimeError(
            f"a rebuild stopped before its entry in {log_table.location}; run it again"
        )
    if lake.has_partition(changes_table, step):
        apply_and_log(step)
        step += 1
    lake.write_partition(changes_table, step, find_changes(step))
    apply_and_log(step)
    return step


def begin_rebuild(lake: Lake, log_table: Table) -> int:
    """Mark a full rebuild as in progress and return its step number.

    The rebuild supersedes any interrupted step. Until the caller logs it, the tables may be
    partially written, so `run_step` raises an error.
    """
    step = lake.last_partition(log_table) + 1
    lake.folder(log_table).mark(_REBUILD_MARKER_TEMPLATE.format(step))
    return step
