"""Keyed tables: a merge replaces the rows of the keys it carries.

Spark has no MERGE for plain Parquet, so a keyed table is a folder of
numbered versions (``v00001``, ``v00002``, ...).  A merge reads the newest
complete version, keeps the rows whose key is absent from the update, adds
the update rows, and writes the result as the next version; a version counts
only once its ``_SUCCESS`` marker exists, so a merge stopped half way leaves
the previous version current.  Readers never see a partial merge.  A version's
name ends in a digest of what was merged, so the same files are merged once.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from areapulse.operators.dedup import deal_by_key
from areapulse.sources.tables import SourceTables, file_stamps
from areapulse.sources.workspace import code_fingerprint, digest, path_exists

VERSION = re.compile(r"v(\d+)(?:-[0-9a-f]+)?")


class KeyedTable:
    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)

    def _versions(self) -> dict[int, str]:
        """Folder names of the complete versions by number."""
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(root):
            return {}
        names = [m for status in fs.listStatus(root) if (m := VERSION.fullmatch(status.getPath().getName()))]
        return {int(m[1]): m[0] for m in names if path_exists(self.spark, f"{self.path}/{m[0]}/_SUCCESS")}

    def current_version(self) -> int | None:
        return max(self._versions(), default=None)

    def read(self) -> DataFrame:
        versions = self._versions()
        if not versions:
            raise FileNotFoundError(f"keyed table {self.path} has no complete version")
        return self.spark.read.parquet(f"{self.path}/{versions[max(versions)]}")

    def merge(self, updates: DataFrame, resolve: Callable[[DataFrame], DataFrame] | None = None, mark: str = "") -> int:
        """Merge ``updates`` and return the new version number.

        Without ``resolve`` the update rows replace all current rows of their
        keys.  With ``resolve`` the current and update rows are stacked and
        ``resolve`` decides which rows each key keeps (for example the latest
        issue); they come to it dealt by key, in partitions of bounded size.
        ``mark`` ends the name of the version's folder.
        """
        version = self.current_version()
        if version is None:
            merged = resolve(deal_by_key(updates, self.keys)) if resolve else updates
        else:
            current = self.read()
            if resolve:
                merged = resolve(deal_by_key(current.unionByName(updates), self.keys))
            else:
                touched = updates.select(*self.keys).distinct()
                cond = [current[k].eqNullSafe(touched[k]) for k in self.keys]
                kept = current.join(touched, cond, "left_anti")
                merged = kept.unionByName(updates)
        nxt = (version or 0) + 1
        merged.write.mode("overwrite").parquet(f"{self.path}/v{nxt:05d}{mark}")
        return nxt

    def merge_files(self, sources: SourceTables, name: str, resolve: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Merge source ``name`` unless its files are in the table already; return the table.

        ``resolve`` must give the same rows however often and in whatever order files come.
        """
        files = file_stamps(self.spark, sources.path(name))
        mark = "-" + digest("|".join([*files, code_fingerprint()]))
        if not any(folder.endswith(mark) for folder in self._versions().values()):
            self.merge(sources.read(name), resolve, mark)
        return self.read()
