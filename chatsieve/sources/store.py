"""A versioned Parquet table with atomic upserts, for policy and other state kept across runs."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chatsieve.plans.lookups import Lookup, lookup_join
from chatsieve.sources.files import StoragePath
from chatsieve.sources.tables import empty_table

DELETED = "deleted"

_CHANGES = "changes"
_MERGED = "merged"
_SNAPSHOT = "snapshot"
_MAX_IN_LIST_KEYS = 500


class _Part(NamedTuple):
    """A data directory of the store. Parts sort by version, with each version's changes first.

    A merged part covers all commits since version ``after``; a snapshot covers the full history.
    """

    version: int
    kind: str
    after: int | None = None

    @classmethod
    def named(cls, name: str) -> "_Part":
        kind, version, *after = name.split("-")
        return cls(int(version), kind, *map(int, after))

    @property
    def name(self) -> str:
        return f"{self.kind}-{self.version}" + (
            "" if self.after is None else f"-{self.after}"
        )


class VersionedStore:
    """A table with one row per key, updated through versioned commits.

    A commit writes only its changed rows to a new directory, then writes a commit marker. Readers
    see only committed directories, so a crash leaves either the old or the new state. Empty commits
    and repeated versions are no-ops, so a streaming batch ID is safe to use as the version.

    The latest row per key wins, and a row with ``deleted`` set is a tombstone. If ``combine`` is
    given (an aggregate such as ``F.min``), values are aggregated across all commits instead.

    A read opens at most ``snapshot_every`` directories. Beyond that, the newest are compacted into
    one. An older directory is included only once they reach half its size, so small commits do not
    rewrite a large state. Superseded directories are deleted one compaction later, and only if this
    instance wrote them and ``keep_from`` does not require them.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        keys: Sequence[str],
        combine: Callable[[str], Column] | None = None,
        snapshot_every: int = 16,
    ):
        self._spark = spark
        self._location = location
        self._markers = f"{location}/_committed"
        self._schema = schema
        self._columns = StructType.fromDDL(schema).names
        self._keys = list(keys)
        self._values = [name for name in self._columns if name not in keys]
        self._combine = combine
        self._snapshot_every = snapshot_every
        self._written: list[_Part] = []
        self.keep_from: int | None = None

    def latest_version(self, max_version: int | None = None) -> int:
        """Return the version of the latest non-empty commit, or -1 if there is none."""
        return max((part.version for part in self._parts(max_version)), default=-1)

    def size(self, version: int | None = None) -> int:
        """Return the on-disk size in bytes of the parts that make up ``version``."""
        return sum(
            StoragePath(self._spark, self._folder(p)).size()
            for p in self._parts(version)
        )

    def read(
        self,
        version: int | None = None,
        matching: DataFrame | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Read the state as of ``version``, by default the latest.

        Both filters are pushed down to the sorted files, so a small batch scans little of a large
        store. ``matching`` holds some or all key columns and is applied as a semi join. ``where``
        must be monotonic: once true for a key, it must stay true in later versions.
        """
        parts = self._parts(version)
        if not parts:
            return empty_table(self._spark, self._schema)
        df = self._scan(parts)
        if where is not None:
            df = df.filter(where)
        if matching is not None:
            key_lookup = Lookup.of(matching.distinct())
            candidates = df.filter(_scan_filter(key_lookup))
            df = lookup_join(
                candidates, key_lookup, matching.columns, "semi", self._keys
            )
        if len(parts) > 1:
            df = self._merge(df, base_version=parts[0].version)
        return df.filter(~F.col(DELETED)).select(*self._columns)

    def commit(self, version: int, changes: DataFrame) -> None:
        """Apply ``changes``, at most one row per key, unless ``version`` is already committed."""
        if version <= self.latest_version():
            return
        part = _Part(version, _CHANGES)
        if self._write(part, changes.sortWithinPartitions(*self._keys)) == 0:
            StoragePath(self._spark, self._folder(part)).remove()
            return
        self._mark(part)
        if len(self._parts()) > self._snapshot_every:
            self._compact(version)

    def upsert(self, changes: DataFrame) -> None:
        """Apply ``changes`` as the next version."""
        self.commit(self.latest_version() + 1, changes)

    def _scan(self, parts: Sequence[_Part]) -> DataFrame:
        stored_schema = f"{self._schema}, {DELETED} boolean, version bigint"
        return self._spark.read.schema(stored_schema).parquet(*map(self._folder, parts))

    def _merge(self, df: DataFrame, base_version: int) -> DataFrame:
        if self._combine is not None:
            agg_exprs = (self._combine(name).alias(name) for name in self._values)
            return (
                df.groupBy(*self._keys)
                .agg(*agg_exprs)
                .withColumn(DELETED, F.lit(False))
            )
        latest_changes = (
            df.filter(F.col("version") > base_version)
            .groupBy(*self._keys)
            .agg(F.max_by(F.struct(*self._values, DELETED), "version").alias("row"))
            .select(*self._keys, "row.*")
        )
        base = df.filter(F.col("version") == base_version).drop("version")
        return base.join(latest_changes, self._keys, "anti").unionByName(latest_changes)

    def _parts(self, version: int | None = None) -> list[_Part]:
        """List the parts of ``version``: the latest snapshot, if any, and subsequent changes."""
        parts: list[_Part] = []
        for part in sorted(
            map(_Part.named, StoragePath(self._spark, self._markers).names())
        ):
            if version is not None and part.version > version:
                break
            if part.kind == _SNAPSHOT:
                parts = []
            elif part.kind == _MERGED:
                parts = [earlier for earlier in parts if earlier.version <= part.after]
            parts.append(part)
        return parts

    def _write(self, part: _Part, df: DataFrame) -> int:
        """Write a part without committing it and return its row count."""
        deleted = F.col(DELETED) if DELETED in df.columns else F.lit(False)
        version = F.lit(part.version).cast("bigint")
        output_df = df.select(
            *self._columns, deleted.alias(DELETED), version.alias("version")
        )
        observation = Observation()
        observed_df = output_df.observe(observation, F.count("*").alias("rows"))
        observed_df.write.mode("overwrite").parquet(self._folder(part))
        return observation.get["rows"]

    def _mark(self, part: _Part) -> None:
        StoragePath(self._spark, f"{self._markers}/{part.name}").touch()
        self._written.append(part)

    def _compact(self, version: int) -> None:
        parts = self._parts()
        sizes = [StoragePath(self._spark, self._folder(part)).size() for part in parts]
        start_idx = max(len(parts) - 2, 0)
        while start_idx and sizes[start_idx - 1] <= 2 * sum(sizes[start_idx:]):
            start_idx -= 1
        if start_idx:
            part = _Part(version, _MERGED, after=parts[start_idx - 1].version)
            df = self._merge(
                self._scan(parts[start_idx:]), base_version=parts[start_idx].version
            )
        else:
            part, df = _Part(version, _SNAPSHOT), self.read()
        self._write(part, df.orderBy(*self._keys))
        self._mark(part)
        # Retain the previous version: a retry of the batch that committed this one reads it.
        min_version = (
            version - 1 if self.keep_from is None else min(version - 1, self.keep_from)
        )
        retained = self._parts(min_version)
        for stale in [
            p for p in self._written if p.version <= min_version and p not in retained
        ]:
            self._written.remove(stale)
            StoragePath(self._spark, f"{self._markers}/{stale.name}").remove()
            StoragePath(self._spark, self._folder(stale)).remove()

    def _folder(self, part: _Part) -> str:
        return f"{self._location}/{part.name}"


def _scan_filter(key_lookup: Lookup) -> Column:
    """Build an IN-list or range predicate on the lookup keys so that Parquet can skip pages."""
    names = [
        name
        for name, dtype in key_lookup.rows.dtypes
        if dtype in ("string", "int", "bigint")
    ]
    if not names:
        return F.lit(True)
    if key_lookup.count <= _MAX_IN_LIST_KEYS:
        in_lists = key_lookup.rows.agg(*map(F.collect_set, names)).first()
        return reduce(
            and_, (F.col(name).isin(values) for name, values in zip(names, in_lists))
        )
    ranges = key_lookup.rows.agg(
        *(F.array(F.min(name), F.max(name)) for name in names)
    ).first()
    return reduce(
        and_, (F.col(name).between(*bounds) for name, bounds in zip(names, ranges))
    )
