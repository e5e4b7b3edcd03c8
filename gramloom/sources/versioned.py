"""Versioned Parquet tables with atomic commits.

Each commit attempt writes to a new directory, which becomes visible once an empty marker of the same name is written.
If a writer fails in between, the last committed version stays readable. Nothing is ever overwritten, and a writer
deletes only superseded versions that it wrote itself. Concurrent writers are not supported.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from gramloom.sources import files
from gramloom.sources.tables import create_literal_df

# Number of recent versions that stay readable. A reader must finish before that many more are committed.
RETENTION_SETTING = "spark.gramloom.retainedVersions"
DEFAULT_RETAINED_VERSIONS = 5

# Data directories and commit markers are named ``<version>.<attempt>.<kind>``, so that they sort by version. A layer
# holds a full snapshot, one version's changes, or the compacted changes since the version in ``since-<version>``.
_SNAPSHOT = "snapshot"
_CHANGES = "changes"
_SINCE = "since-"


def _parse_version(name: str) -> int:
    return int(name.partition(".")[0])


def _parse_start_version(name: str) -> int:
    kind = name.rpartition(".")[2]
    return (
        0
        if kind == _SNAPSHOT
        else (
            _parse_version(name) if kind == _CHANGES else int(kind.removeprefix(_SINCE))
        )
    )


def _get_active_layers(commits: list[str]) -> list[str]:
    """Return the commits that no later snapshot or compaction supersedes. ``commits`` must be sorted."""
    layers = []
    for name in reversed(commits):
        if not layers or _parse_version(name) < _parse_start_version(layers[0]):
            layers.insert(0, name)
    return layers


def _select_layers_to_compact(layers: list[str], version: int) -> list[str]:
    """Select the newest layers, stopping at one that spans more versions than all later layers combined.

    Old, large layers are compacted less and less often, so each row is rewritten only a logarithmic number of times.
    """
    start = len(layers) - 1
    while (
        start
        and 2 * _parse_version(layers[start - 1])
        - _parse_start_version(layers[start - 1])
        < version
    ):
        start -= 1
    return layers[start:]


@dataclass(frozen=True, eq=False)
class VersionedTable:
    """A merge-on-read table stored as layers of changes.

    ``merge`` reduces the rows to one per key and must accept its own output; without it, changes are appended.
    Applying changes writes only those changes. Layers are merged on read, and the newest are compacted into one
    whenever there would be more than ``max_layers``.
    """

    spark: SparkSession
    path: str
    schema: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    max_layers: int = 16
    _written: files.ManagedPaths = field(
        default_factory=files.ManagedPaths, init=False, repr=False
    )

    def next_version(self) -> int:
        """Return the last committed version plus one, or 0 if there are no commits."""
        return max(map(_parse_version, self._names("commits")), default=-1) + 1

    def apply(self, version: int, changes: DataFrame) -> None:
        """Commit ``changes`` as ``version``. No-op if that version is already committed."""
        layers = _get_active_layers(self._names("commits"))
        if len(layers) < self.max_layers:
            self._commit(version, changes, _CHANGES)
        else:
            layers_to_compact = _select_layers_to_compact(layers, version)
            compacted_df = self._merged(
                self._scan(layers_to_compact).unionByName(changes)
            )
            self._commit(
                version,
                compacted_df,
                f"{_SINCE}{_parse_start_version(layers_to_compact[0])}",
            )

    def replace(self, version: int, df: DataFrame) -> None:
        """Commit ``df`` as a full snapshot at ``version``. No-op if that version is already committed."""
        self._commit(version, df, _SNAPSHOT)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state just prior to the retained version ``before``."""
        return self._merged(self.read_unmerged(before))

    def read_unmerged(self, before: int | None = None) -> DataFrame:
        """Like :meth:`read`, but skip the merge and its shuffle, so a key may have a row from each layer."""
        commits = self._names("commits")
        visible_commits = [
            name for name in commits if before is None or _parse_version(name) < before
        ]
        if len(commits) - len(visible_commits) >= self._retained_versions():
            raise ValueError(
                f"{self.path} does not retain its state before version {before}; see {RETENTION_SETTING}"
            )
        return self._scan(_get_active_layers(visible_commits))

    def superseded_paths(self) -> list[str]:
        """List markers and directories that no retained version needs, e.g. from earlier writers or failed attempts."""
        commits = self._names("commits")
        histories = (
            commits[: len(commits) - age]
            for age in range(min(self._retained_versions(), len(commits)))
        )
        retained = {
            name for history in histories for name in _get_active_layers(history)
        }
        next_version = self.next_version()
        entries = [
            *(("commits", name) for name in commits),
            *(("data", name) for name in self._names("data")),
        ]
        superseded = (
            (subdir, name)
            for subdir, name in entries
            if name not in retained and _parse_version(name) < next_version
        )
        return [f"{self.path}/{subdir}/{name}" for subdir, name in superseded]

    def _retained_versions(self) -> int:
        """Return the retention count: at least two, because a retried batch reads the state before its own version."""
        return max(
            int(self.spark.conf.get(RETENTION_SETTING, str(DEFAULT_RETAINED_VERSIONS))),
            2,
        )

    def _names(self, subdir: str) -> list[str]:
        return files.list_visible_names(self.spark, f"{self.path}/{subdir}")

    def _merged(self, df: DataFrame) -> DataFrame:
        return self.merge(df) if self.merge else df

    def _scan(self, layers: list[str]) -> DataFrame:
        if not layers:
            return create_literal_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/data/{name}" for name in layers)
        )

    def _commit(self, version: int, df: DataFrame, kind: str) -> None:
        if version >= self.next_version():
            name = f"{version:010d}.{uuid.uuid4().hex}.{kind}"
            df.write.parquet(
                self._written.claim(self.spark, f"{self.path}/data/{name}")
            )
            files.write_side_file(
                self.spark,
                self._written.claim(self.spark, f"{self.path}/commits/{name}"),
                "",
            )
            for path in self.superseded_paths():
                self._written.release(self.spark, path)
