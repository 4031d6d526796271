"""Versioned Parquet tables with crash-safe updates whose cost is proportional to the changed data.

An update writes a new folder and then commits a small manifest of the folders that make up the table.
Until then readers see the previous version, and nothing is ever deleted. An upsert writes only the rows
of changed keys, as a *patch*, which readers apply with a join (merge-on-read). Concurrent writers are not supported.
"""

import json
import logging
import uuid
from bisect import bisect
from collections.abc import Callable, Collection, Sequence
from functools import cached_property
from itertools import accumulate
from statistics import median

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    lit,
    trunc,
)
from pyspark.sql.types import StructType

from panelwise.functions.clock import truncate_to_day
from panelwise.runtime import files
from panelwise.runtime.joins import Lookup, BloomFilter, equi_join
from panelwise.runtime.scratch import create_literal_df
from panelwise.runtime.settings import TABLE_GRAIN

_GRAINS = ("day", "week", "month", "year")
_UNDATED = "undated"
_MAX_PARTS_PER_PERIOD = 16

# A partition is rewritten once its patches exceed this fraction of its base data size.
_MAX_PATCH_RATIO = 0.25

# A patch row represents ``_copies`` identical rows as of ``_version``. Zero copies is a tombstone for a deleted key.
_PATCH_FIELDS = "_copies int, _version bigint"

# Base data above this size is Bloom-filtered before the join with its patches. Below it, the extra jobs do not pay off.
_FILTER_THRESHOLD_BYTES = 1 << 20

# A task keeps one file open per partition up to this limit, and only sorts its rows if it has more partitions.
_MAX_FILE_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_FILE_WRITERS = 32

_log = logging.getLogger(__name__)


class VersionedTable:
    """A versioned table in ``folder``, optionally partitioned into periods by ``time_column``.

    ``TABLE_GRAIN`` sets the partition granularity at table creation. Versions are consecutive, starting at 0.
    Every update takes an optional ``version`` and is skipped if the table has already reached it, which
    makes micro-batch retries idempotent. Without a version, an append or upsert that changes nothing
    commits nothing. Appends and upserts cannot be mixed in one table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        time_column: str | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.time_column = time_column

    def latest_version(self) -> int:
        """Return the latest version, or -1 if there is none. Uses exponential search to scale to long histories."""
        latest, stride = -1, 1
        while stride:
            if files.exists(self.spark, self._listing_path(latest + stride)):
                latest, stride = latest + stride, stride * 2
            else:
                stride //= 2
        return latest

    def exists(self) -> bool:
        """Return whether the first version has been committed."""
        return files.exists(self.spark, self._listing_path(0))

    @cached_property
    def period(self) -> Column:
        """Column expression for a row's partition value."""
        if self.time_column is None:
            return lit(_UNDATED)
        grain = self._listing()["grain"]
        day = truncate_to_day(self.time_column)
        return coalesce(
            (day if grain == "day" else trunc(day, grain)).cast("string"), lit(_UNDATED)
        )

    def read(
        self, periods: Collection[str] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read the given periods (default: all) as of ``version`` (default: latest)."""
        return self._resolve(self._listing(version), periods)

    def write(
        self,
        df: DataFrame,
        overwrite_periods: Collection[str] | None = None,
        version: int | None = None,
    ) -> None:
        """Commit a version that overwrites the given periods, or the whole table, with ``df``.

        The data is written with its current partitioning; pass freshly shuffled data through ``clustered`` first.
        """
        if (new_version := self._next_version(version)) is not None:
            manifest = self._listing(new_version - 1)
            retained_parts = [
                part
                for part in manifest["parts"]
                if overwrite_periods is not None
                and part["period"] not in overwrite_periods
            ]
            self._publish(
                manifest | {"parts": retained_parts + self._store(df, new_version)},
                new_version,
            )

    def clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance rows by period to avoid small files; Spark splits large partitions."""
        return (
            df.withColumn("period", self.period)
            .hint("rebalance", "period")
            .drop("period")
        )

    def append(self, df: DataFrame, version: int | None = None) -> None:
        """Append rows to the table."""
        self._add(df.select(*self.schema.names), None, version)

    def changes(
        self, df: DataFrame, key_columns: Sequence[str], **aggregates: Column
    ) -> Lookup:
        """Build a lookup of changed rows for an update. A row's key must determine its period."""
        return Lookup(df, key_columns, periods=collect_set(self.period), **aggregates)

    def matching(self, changes: Lookup, version: int | None = None) -> DataFrame:
        """Return the stored rows whose key appears in ``changes``, reading only the affected partitions.

        Changes are skewed toward recent partitions and sparse in the many older ones. If there are too many to
        broadcast, the keys of the sparse partitions are still broadcast. The remaining partitions shuffle only
        the rows that pass a Bloom filter.
        """
        manifest = self._listing(version)
        periods = sorted(
            {part["period"] for part in manifest["parts"]}.intersection(
                changes.measures["periods"]
            )
        )

        def read_matches(selected_periods: list[str]) -> DataFrame:
            if not selected_periods:
                return self._load([])
            keys = changes.narrowed(self.period.isin(selected_periods))
            if keys.is_broadcast("semi"):
                return self._resolve(
                    manifest, selected_periods, lambda df: keys.join(df, "semi")
                )
            bloom_filter = BloomFilter(keys.rows, keys.on)
            return self._resolve(
                manifest,
                selected_periods,
                lambda df: keys.join(bloom_filter.passing(df), "semi"),
            )

        if changes.is_broadcast("semi"):
            return read_matches(periods)
        counts = dict(changes.rows.groupBy(self.period).count().collect())
        max_broadcast_rows = changes.share_within_limit("semi") * sum(counts.values())
        periods_by_count = sorted(periods, key=counts.get)
        n_broadcast = bisect(
            list(accumulate(map(counts.get, periods_by_count))), max_broadcast_rows
        )
        return read_matches(periods_by_count[:n_broadcast]).union(
            read_matches(periods_by_count[n_broadcast:])
        )

    def unseen(
        self, df: DataFrame, key_columns: Sequence[str], version: int | None = None
    ) -> DataFrame:
        """Deduplicate ``df`` by key and drop keys already in the table. Evaluates ``df`` once, eagerly."""
        incoming = self.changes(df.dropDuplicates(list(key_columns)), key_columns)
        return incoming.rows.join(
            self.matching(incoming, version).select(*key_columns),
            list(key_columns),
            "anti",
        )

    def upsert(
        self, changes: Lookup, df: DataFrame, version: int | None = None
    ) -> None:
        """Replace all stored rows for the changed keys with ``df``. Changed keys missing from ``df`` are deleted."""
        columns = self.schema.names
        key_window = Window.partitionBy(*changes.on)
        combined_df = (
            self.matching(changes)
            .withColumn("_is_new", lit(False))
            .union(df.select(*columns, lit(True)))
        )
        n_new = count_if("_is_new").cast("int")
        n_old = count_if(~col("_is_new"))
        counts_df = combined_df.groupBy(*columns).agg(
            n_new.alias("_copies"), (n_new != n_old).alias("_differs")
        )
        is_live_or_tombstone = (col("_copies") > 0) | (
            F.max("_copies").over(key_window) == 0
        )
        patch_df = counts_df.withColumn(
            "_differs", F.max("_differs").over(key_window) & is_live_or_tombstone
        ).filter("_differs")
        self._add(patch_df.drop("_differs"), changes.on, version)

    def obsolete_folders(self, keep_first: bool = False) -> list[str]:
        """Return the data folders that are no longer needed, for a retention policy to delete.

        The last two versions are retained for batch retries. ``keep_first`` also retains version 0, for comparisons.
        """
        latest = self.latest_version()
        manifests = map(
            self._listing,
            {min(latest, 0) if keep_first else latest, latest - 1, latest},
        )
        referenced_paths = {
            part["path"] for manifest in manifests for part in manifest["parts"]
        }
        data_dirs = files.list_names(self.spark, files.join(self.folder, "data"))
        candidate_dirs = [
            files.join("data", name)
            for name in data_dirs
            if int(name.partition("-")[0]) <= latest
        ]
        paths = {
            part["path"]
            for data_dir in candidate_dirs
            for part in self._parts_in(data_dir)
        }
        return [
            files.join(self.folder, path) for path in sorted(paths - referenced_paths)
        ]

    def _next_version(self, version: int | None) -> int | None:
        """Return the version to commit, or None if the table has already reached ``version``."""
        latest = self.latest_version()
        if version is not None and version > latest + 1:
            raise RuntimeError(
                f"{self.folder} ends at version {latest}, so version {version} would lose updates"
            )
        return latest + 1 if version is None or version > latest else None

    def _add(self, df: DataFrame, key: list[str] | None, version: int | None) -> None:
        """Commit appended rows, or a patch if ``key`` is given, and compact the affected partitions as needed."""
        if (new_version := self._next_version(version)) is None:
            return
        manifest = self._listing(new_version - 1)
        if manifest.setdefault("key", key) != key:
            raise ValueError(
                f"{self.folder} is updated by the key {manifest['key']}, not by {key}"
            )
        new_parts = self._store(
            self.clustered(df.withColumn("_version", lit(new_version).cast("long"))),
            new_version,
        )
        affected_periods = {part["period"] for part in new_parts}
        existing_parts = manifest["parts"]
        manifest["parts"] = existing_parts + new_parts

        def size_bytes(period: str, is_patch: bool) -> int:
            return sum(
                part["bytes"]
                for part in _filter_parts(existing_parts, {period}, is_patch)
            )

        def replace_parts(parts: list[dict], replacement_df: DataFrame) -> None:
            retained_parts = [part for part in manifest["parts"] if part not in parts]
            manifest["parts"] = retained_parts + self._store(
                self.clustered(replacement_df), new_version
            )

        if periods_to_rewrite := {
            period
            for period in affected_periods
            if size_bytes(period, True) > _MAX_PATCH_RATIO * size_bytes(period, False)
        }:
            replace_parts(
                [
                    part
                    for part in manifest["parts"]
                    if part["period"] in periods_to_rewrite
                ],
                self._resolve(manifest, periods_to_rewrite),
            )
        if small_parts := [
            part
            for period in affected_periods
            for part in _select_parts_to_compact(
                _filter_parts(manifest["parts"], {period}, bool(key))
            )
        ]:
            replace_parts(small_parts, self._load(small_parts))
        if new_parts or version is not None or new_version == 0:
            self._publish(manifest, new_version)

    def _resolve(
        self,
        manifest: dict,
        periods: Collection[str] | None,
        key_filter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the given periods and merge their patches, keeping the latest rows for each patched key.

        Unless ``key_filter`` already limits the keys, a Bloom filter keeps unpatched rows out of the join.
        """

        def load(parts: list[dict]) -> DataFrame:
            return key_filter(self._load(parts)) if key_filter else self._load(parts)

        patch_parts, base_parts = (
            _filter_parts(manifest["parts"], periods, is_patch)
            for is_patch in (True, False)
        )
        patched_periods = {part["period"] for part in patch_parts}
        unpatched_df = load(
            [part for part in base_parts if part["period"] not in patched_periods]
        )
        if not patch_parts:
            return unpatched_df
        key = manifest["key"]
        patch_df = load(patch_parts)
        patched_base_parts = _filter_parts(base_parts, patched_periods, False)
        patched_keys_df = load(
            _filter_parts(
                patch_parts, {part["period"] for part in patched_base_parts}, True
            )
        ).select(*key)
        candidate_df = load(patched_base_parts)
        if (
            not key_filter
            and sum(part["bytes"] for part in patched_base_parts)
            > _FILTER_THRESHOLD_BYTES
        ):
            bloom_filter = BloomFilter(patched_keys_df, key)
            unpatched_df = unpatched_df.union(bloom_filter.rejected(candidate_df))
            candidate_df = bloom_filter.passing(candidate_df)
        unmatched_df = equi_join(candidate_df, patched_keys_df, key, "anti")
        is_latest = col("_version") == F.max("_version").over(Window.partitionBy(*key))
        latest_df = patch_df.withColumn("_is_latest", is_latest).filter("_is_latest")
        exploded_df = latest_df.withColumn(
            "_copy", explode(array_repeat(lit(0), "_copies"))
        )
        return unpatched_df.union(unmatched_df).union(
            exploded_df.select(*self.schema.names)
        )

    def _load(self, parts: list[dict]) -> DataFrame:
        """Read the given parts, which must be either all patches or all base data."""
        if not parts:
            return create_literal_df(self.spark, [], self.schema)
        schema = StructType(
            [
                *self.schema,
                *(StructType.fromDDL(_PATCH_FIELDS) if parts[0]["is_patch"] else []),
            ]
        )
        return self.spark.read.schema(schema).parquet(
            *(files.join(self.folder, part["path"]) for part in parts)
        )

    def _store(self, df: DataFrame, version: int) -> list[dict]:
        """Write base data or a patch to a new folder and return its parts, one per partition."""
        if self.spark.conf.get(_MAX_FILE_WRITERS_CONF, None) is None:
            self.spark.conf.set(_MAX_FILE_WRITERS_CONF, _MAX_FILE_WRITERS)
        data_dir = files.join("data", f"{version}-{uuid.uuid4().hex}")
        is_patch = "_copies" in df.columns
        output_df = df.select(
            *self.schema.names, *(["_copies", "_version"] if is_patch else [])
        )
        output_df.withColumn("period", self.period).write.parquet(
            files.join(self.folder, data_dir), partitionBy="period"
        )
        return [
            part
            | {
                "is_patch": is_patch,
                "bytes": files.directory_size_bytes(
                    self.spark, files.join(self.folder, part["path"])
                ),
            }
            for part in self._parts_in(data_dir)
        ]

    def _publish(self, manifest: dict, version: int) -> None:
        files.publish_text(
            self.spark, self._listing_path(version), json.dumps(manifest)
        )
        _log.info("published version %d of %s", version, self.folder)

    def _parts_in(self, data_dir: str) -> list[dict[str, str]]:
        return [
            {
                "period": child.removeprefix("period="),
                "path": files.join(data_dir, child),
            }
            for child in files.list_names(self.spark, files.join(self.folder, data_dir))
            if child.startswith("period=")
        ]

    def _listing_path(self, version: int) -> str:
        return files.join(self.folder, "versions", f"{version}.json")

    def _listing(self, version: int | None = None) -> dict:
        version = self.latest_version() if version is None else version
        if version >= 0:
            manifest = json.loads(
                files.read_text(self.spark, self._listing_path(version))
            )
            return manifest | {
                "parts": [
                    {"is_patch": False, "bytes": 0} | part for part in manifest["parts"]
                ]
            }
        grain = TABLE_GRAIN.get(self.spark)
        if grain not in _GRAINS:
            raise ValueError(
                f"{TABLE_GRAIN.name} must be one of {_GRAINS}, got {grain!r}"
            )
        return {"grain": grain, "parts": []}


def _filter_parts(
    parts: list[dict], periods: Collection[str] | None, is_patch: bool
) -> list[dict]:
    return [
        part
        for part in parts
        if part["is_patch"] == is_patch
        and (periods is None or part["period"] in periods)
    ]


def _select_parts_to_compact(parts: list[dict]) -> list[dict]:
    """Return the parts to compact once a partition has too many, skipping those far above the median size."""
    if len(parts) < _MAX_PARTS_PER_PERIOD:
        return []
    return [
        part for part in parts if part["bytes"] <= 4 * median(p["bytes"] for p in parts)
    ]
