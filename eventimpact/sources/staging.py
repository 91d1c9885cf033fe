"""Stage sources in cluster storage idempotently, so that reruns and restarts reuse the existing copy."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession

from eventimpact.sources import files

_MARKER_FILE = "_STAGED.json"
_DATA_FOLDER = "data"


@dataclass(frozen=True)
class StagedCopy:
    """The data path of a completed staged copy and the ID of the run that wrote it."""

    path: str
    run_id: str


def find_staged_copy(spark: SparkSession, target_dir: str) -> StagedCopy | None:
    """Return the completed staged copy in ``target_dir``, or ``None`` if there is none."""
    if not files.exists(spark, f"{target_dir}/{_MARKER_FILE}"):
        return None
    return StagedCopy(
        f"{target_dir}/{_DATA_FOLDER}",
        files.read_marker(spark, f"{target_dir}/{_MARKER_FILE}")["run_id"],
    )


def stage_if_absent(
    spark: SparkSession, target_dir: str, write: Callable[[str], None], run_id: str
) -> StagedCopy:
    """Return the staged copy in ``target_dir``, creating it if needed by calling ``write`` with a new path.

    The copy is written to a temporary sibling directory and renamed on completion, so the target never
    contains partial output from a failed attempt. Missing directories are created.
    """

    def write_data_and_marker(temp_dir: str) -> None:
        write(f"{temp_dir}/{_DATA_FOLDER}")
        files.write_marker(spark, f"{temp_dir}/{_MARKER_FILE}", {"run_id": run_id})

    if existing_copy := find_staged_copy(spark, target_dir):
        return existing_copy
    files.write_folder_atomically(spark, target_dir, write_data_and_marker)
    return StagedCopy(f"{target_dir}/{_DATA_FOLDER}", run_id)


def stage_sources(
    spark: SparkSession,
    base_dir: str,
    writers: Mapping[str, Callable[[str], None]],
    run_id: str,
) -> dict[str, StagedCopy]:
    """Stage each source sequentially in its own directory under ``base_dir``, skipping those already staged."""
    return {
        name: stage_if_absent(spark, f"{base_dir}/{name}", write, run_id)
        for name, write in writers.items()
    }
