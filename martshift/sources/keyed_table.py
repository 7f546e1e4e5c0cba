"""A Parquet table with one current row per key that supports upserts without a full rewrite."""

import json
from collections import deque
from collections.abc import Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, row_number, substring_index
from pyspark.sql.types import StructType

from martshift.errors import SourceError
from martshift.operators.joins import KeySet, union_by_name
from martshift.sources.files import Folder, OwnedFolder
from martshift.sources.folders import escape_glob

# After this many upserts, the next one compacts them into the affected base files to keep reads cheap.
MAX_PENDING_UPSERTS = 10
# A DataFrame from ``read`` stays valid until this many further commits have been made.
RETAINED_COMMITS = 10

_DONE_SUFFIX = ".done"
_MANIFEST_FILE = "contents.json"


class _Manifest(NamedTuple):
    """A commit's base files (``settled``) and delta files per upsert (``pending``). Paths are relative to ``data``."""

    schema: dict
    settled: list[str]
    pending: list[list[str]]

    @property
    def changes(self) -> list[str]:
        return [file for delta_files in self.pending for file in delta_files]


class KeyedTable:
    """A merge-on-read table: base files range-partitioned by key, plus delta files from recent upserts.

    The caller numbers the commits, so ``version`` tracks the table's progress. A commit is visible only once its marker
    file exists, so an interrupted write leaves the table unchanged and a repeated one is skipped. There must be only
    one writer at a time. The writer deletes its own commits and files once they are superseded.

    Files get a Bloom filter for each column in ``looked_up_by``, so that selective lookups skip most of the data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        looked_up_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.keys = list(keys)
        self._folder = Folder(spark, path)
        self._options = {
            f"parquet.bloom.filter.enabled#{column}": "true" for column in looked_up_by
        }
        self._options["parquet.bloom.filter.adaptive.enabled"] = "true"
        self._own_commits: deque[tuple[str, OwnedFolder, _Manifest]] = deque()
        self._own_files: dict[OwnedFolder, set[str]] = {}

    @property
    def version(self) -> int | None:
        """The latest committed version, or ``None`` if the table has never been written."""
        head = self._head()
        return None if head is None else _parse_version(head)

    def has_reached(self, version: int) -> bool:
        """Return whether ``version`` or a later one has been committed."""
        current_version = self.version
        return current_version is not None and current_version >= version

    def read(self, key_filter: KeySet | None = None) -> DataFrame:
        """Return the current rows, optionally limited by ``key_filter``, which must use key or immutable columns."""
        manifest = self._contents()
        base_df = self._scan(manifest.settled, manifest.schema, key_filter)
        if not manifest.changes:
            return base_df
        changes_df = self._latest_changes(manifest, key_filter)
        return _apply_changes(
            KeySet(changes_df.select(*self.keys)).outside(base_df), changes_df
        )

    def note(self) -> DataFrame:
        """Return the metadata table passed as ``note`` to the latest commit."""
        return self.spark.read.parquet(escape_glob(self._commit_folder().child("note")))

    def upsert(
        self,
        version: int,
        df: DataFrame,
        deletes_df: DataFrame | None = None,
        note: DataFrame | None = None,
    ) -> None:
        """Upsert ``df`` and delete the keys in ``deletes_df``. A no-op if the table is at ``version`` or later.

        ``note`` is optional provenance metadata, committed atomically with the rows.
        """
        current_version = self.version
        if current_version is None:
            manifest = _Manifest(df.schema.jsonValue(), self._write_ranges(df), [])
        elif current_version < version:
            tombstones = (
                []
                if deletes_df is None
                else [deletes_df.selectExpr(*self.keys, "true AS _removed")]
            )
            df = union_by_name(
                df.selectExpr("*", "false AS _removed"), *tombstones
            ).selectExpr("*", f"{version}L AS _version")
            manifest = self._contents()
            manifest.pending.append(self._write(df))
            if len(manifest.pending) > MAX_PENDING_UPSERTS:
                manifest = self._merged(manifest)
        else:
            return
        commit_id = f"{version}.{uuid4().hex}"
        commit_folder = OwnedFolder(
            self.spark, self._folder.child(f"commits/{commit_id}")
        )
        commit_folder.write_text(_MANIFEST_FILE, [json.dumps(manifest._asdict())])
        if note is not None:
            note.write.parquet(commit_folder.child("note"))
        self._folder.touch(commit_id + _DONE_SUFFIX)
        self._own_commits.append((commit_id, commit_folder, manifest))
        self._expire()

    def _merged(self, manifest: _Manifest) -> _Manifest:
        """Compact pending upserts, rewriting only the base files that contain a changed key."""
        changes_df = self._latest_changes(manifest)
        changed_keys = KeySet(changes_df.select(*self.keys))
        stale_files = set()
        if manifest.settled:
            file_col = substring_index("_metadata.file_path", "/", -2).alias("_file")
            matched_df = changed_keys.within(
                self._scan(manifest.settled, manifest.schema).select(
                    *self.keys, file_col
                )
            )
            stale_files = {
                name for (name,) in matched_df.select("_file").distinct().collect()
            }
        new_files = self._write_ranges(
            _apply_changes(
                changed_keys.outside(self._scan(stale_files, manifest.schema)),
                changes_df,
            )
        )
        return _Manifest(
            manifest.schema,
            [file for file in manifest.settled if file not in stale_files] + new_files,
            [],
        )

    def _latest_changes(
        self, manifest: _Manifest, key_filter: KeySet | None = None
    ) -> DataFrame:
        schema = (
            StructType.fromJson(manifest.schema)
            .add("_removed", "boolean")
            .add("_version", "long")
        )
        changes_df = self._scan(manifest.changes, schema.jsonValue(), key_filter)
        if len(manifest.pending) == 1:
            return changes_df
        version_rank = row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc("_version"))
        )
        return changes_df.withColumn("_rank", version_rank).where("_rank = 1")

    def _scan(
        self,
        files: Sequence[str] | set[str],
        schema: dict,
        key_filter: KeySet | None = None,
    ) -> DataFrame:
        paths = [escape_glob(self._folder.child(f"data/{file}")) for file in files]
        df = self.spark.read.schema(StructType.fromJson(schema)).parquet(*paths)
        return key_filter.within(df) if key_filter else df

    def _write_ranges(self, df: DataFrame) -> list[str]:
        return self._write(df.orderBy(*self.keys))

    def _write(self, df: DataFrame) -> list[str]:
        write_id = uuid4().hex
        folder = OwnedFolder(self.spark, self._folder.child(f"data/{write_id}"))
        df.write.mode("append").options(**self._options).parquet(folder.uri)
        self._own_files[folder] = {f"{write_id}/{file}" for file in folder.names()}
        return sorted(self._own_files[folder])

    def _expire(self) -> None:
        if len(self._own_commits) <= RETAINED_COMMITS:
            return
        commit_id, commit_folder, _ = self._own_commits.popleft()
        self._folder.withdraw(commit_id + _DONE_SUFFIX)
        commit_folder.remove()
        live_files = {
            file
            for *_, manifest in self._own_commits
            for file in manifest.settled + manifest.changes
        }
        for folder, files in list(self._own_files.items()):
            if files.isdisjoint(live_files):
                folder.remove()
                del self._own_files[folder]
            else:
                for file in files - live_files:
                    folder.remove_file(file.partition("/")[2])
                files &= live_files

    def _head(self) -> str | None:
        commits = [
            entry.removesuffix(_DONE_SUFFIX)
            for entry in self._folder.names()
            if entry.endswith(_DONE_SUFFIX)
        ]
        return max(commits, key=_parse_version, default=None)

    def _commit_folder(self) -> Folder:
        head = self._head()
        if head is None:
            raise SourceError(f"no table at {self._folder.uri}")
        return Folder(self.spark, self._folder.child(f"commits/{head}"))

    def _contents(self) -> _Manifest:
        return _Manifest(**json.loads(self._commit_folder().read_text(_MANIFEST_FILE)))


def _parse_version(commit: str) -> int:
    return int(commit.partition(".")[0])


def _apply_changes(unchanged_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    return unchanged_df.union(
        changes_df.where("NOT _removed").select(*unchanged_df.columns)
    )
