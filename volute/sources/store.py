"""Append-only storage for job output.

Each write goes to a new numbered Parquet directory, which becomes visible only once it contains a commit marker.
A failed write therefore leaves the previous result intact, and batch retries are idempotent.

Commit numbers are writer-specific, so each table has a single owner: a streaming query with its checkpoint, a batch
job that supplies its own numbers, or a job that auto-increments versions. Any other writer is rejected.
"""

import hashlib
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from volute.session import run_concurrently
from volute.sources.folders import (
    create_empty_file,
    list_folders_containing,
    create_scratch_folder,
)

COMMIT_MARKER = "_COMMITTED"

_stream_id: ContextVar[str | None] = ContextVar("stream_id", default=None)


class TableOwnershipError(ValueError):
    """Raised when a table contains commits from another writer."""


@contextmanager
def writing_for_stream(stream_id: str) -> Iterator[None]:
    """Attribute writes inside the block to the streaming query with the given ID."""
    token = _stream_id.set(stream_id)
    try:
        yield
    finally:
        _stream_id.reset(token)


@dataclass(frozen=True)
class Table:
    """A directory of numbered commits. Read snapshot tables with ``latest`` and append tables with ``appended``."""

    spark: SparkSession
    path: str

    def commits(self, before: int | None = None) -> dict[int, str]:
        """Return commit directories keyed by ascending number, optionally limited to numbers below ``before``."""
        commit_dirs: dict[int, str] = {}
        for name in list_folders_containing(self.spark, self.path, COMMIT_MARKER):
            number = int(name.partition("-")[0])
            if before is None or number < before:
                commit_dirs.setdefault(number, f"{self.path}/{name}")
        return commit_dirs

    def _own_commits(self, is_numbered: bool) -> tuple[str, dict[int, str]]:
        """Return the current writer's ID and the table's commits, raising if any belong to another writer."""
        stream_id = _stream_id.get()
        commit_dirs = self.commits()
        writer_id = (
            f"stream_{stream_id.replace('-', '')}"
            if stream_id
            else "batch" if is_numbered else "version"
        )
        if any(
            commit_dir.rsplit("-", 2)[1] != writer_id
            for commit_dir in commit_dirs.values()
        ):
            raise TableOwnershipError(
                f"{self.path} was written by another job or from another checkpoint; use a new folder"
            )
        return writer_id, commit_dirs

    def holds(self, number: int) -> bool:
        """Return whether the current writer has already committed ``number``."""
        return number in self._own_commits(is_numbered=True)[1]

    def superseded(self) -> list[str]:
        """Return the snapshot directories that ``latest`` no longer reads, for retention cleanup."""
        return list(self.commits().values())[:-1]

    def commit(self, write_fn: Callable[[str], None], number: int | None = None) -> str:
        """Write a new directory with ``write_fn``, commit it and return its path.

        If ``number`` is already committed, return the existing directory without writing.
        """
        writer_id, commit_dirs = self._own_commits(is_numbered=number is not None)
        if number is None:
            number = max(commit_dirs, default=-1) + 1
        if number in commit_dirs:
            return commit_dirs[number]
        commit_dir = f"{self.path}/{number:08d}-{writer_id}-{uuid.uuid4().hex[:8]}"
        write_fn(commit_dir)
        create_empty_file(self.spark, f"{commit_dir}/{COMMIT_MARKER}")
        return commit_dir

    def write(self, df: DataFrame, number: int | None = None) -> DataFrame:
        """Commit ``df`` under ``number`` (the next number by default) and read back the committed rows."""
        writer = (df.coalesce(1) if df.isLocal() else df).write
        return self.spark.read.schema(df.schema).parquet(
            self.commit(writer.parquet, number)
        )

    def latest(self, before: int | None = None) -> DataFrame | None:
        """Read the latest commit, or return None if there are no commits."""
        commit_dirs = self.commits(before)
        return (
            self.spark.read.parquet(commit_dirs[max(commit_dirs)])
            if commit_dirs
            else None
        )

    def appended(self, before: int | None = None) -> DataFrame | None:
        """Read the union of all commits, or return None if there are no commits."""
        commit_dirs = self.commits(before)
        return self.spark.read.parquet(*commit_dirs.values()) if commit_dirs else None

    def resume(self, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Return a stage's stored result, building and writing it only if no previous run committed it."""
        existing_df = self.latest()
        return self.write(build_fn()) if existing_df is None else existing_df


class Output:
    """A job's output directory. Defaults to a scratch directory that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        self.path = path.rstrip("/") if path else create_scratch_folder(spark)

    def table(self, name: str) -> Table:
        """Return the named table in the output directory."""
        return Table(self.spark, f"{self.path}/{name}")

    def reserved_for(self, *run_key: object) -> "Output":
        """Reserve the directory for a job and its arguments, so that a different run cannot resume from its stages."""
        digest = hashlib.sha256(repr(run_key).encode()).hexdigest()[:16]
        existing_digests = list_folders_containing(
            self.spark, f"{self.path}/run", COMMIT_MARKER
        )
        if not existing_digests:
            create_empty_file(self.spark, f"{self.path}/run/{digest}/{COMMIT_MARKER}")
        elif existing_digests != [digest]:
            raise ValueError(
                f"{self.path} holds a run of another job or with other arguments; choose a new folder"
            )
        return self

    def resume(self, **stages: Callable[[], DataFrame]) -> dict[str, DataFrame]:
        """Run ``Table.resume`` concurrently for independent stages and return the results by name."""
        tasks = (
            partial(self.table(name).resume, build_fn)
            for name, build_fn in stages.items()
        )
        return dict(zip(stages, run_concurrently(self.spark, *tasks)))

    def write(
        self, number: int | None = None, **tables: DataFrame
    ) -> dict[str, DataFrame]:
        """Run ``Table.write`` concurrently for multiple tables and return the results by name."""
        tasks = (
            partial(self.table(name).write, df, number) for name, df in tables.items()
        )
        return dict(zip(tables, run_concurrently(self.spark, *tasks)))
