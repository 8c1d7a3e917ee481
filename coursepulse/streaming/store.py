"""A table kept in parts, of which a commit rewrites only those that changed.

Every part lies in a folder of its own. A manifest names the folder of each part, with
notes about it and about what has been merged so far. A commit writes the new parts into new
folders and then a new manifest under the next number; readers take the newest manifest. A run
that stops in between leaves the earlier parts in force, on any file system and without a
transactional table format.

`KeyedTable` deals rows into a fixed number of parts by a hash of some columns and
replaces the rows of changed keys. It notes the last batch of each stream that it took in, so a
batch that is replayed after a restart counts once.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coursepulse.session import file_system

MANIFEST = "manifest-"
KEEP_VERSIONS = 2


class PartedTable:
    """See the module docstring; one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._replaced: list[list[str]] = []
        self._own: set[str] = set()

    def _fs(self, path: str):
        return file_system(self.spark, path)

    def versions(self) -> list[int]:
        """Numbers of the committed manifests, ascending."""
        fs, root = self._fs(self.root)
        if not fs.exists(root):
            return []
        names = [s.getPath().getName() for s in fs.listStatus(root)]
        return sorted(int(n[len(MANIFEST):]) for n in names if n.startswith(MANIFEST))

    def manifest(self) -> dict:
        """`parts` (folder and notes by name), `schema` and `notes` of the newest version."""
        found = self.versions()
        if not found:
            return {"parts": {}, "schema": None, "notes": {}}
        return json.loads(self.spark.read.text(self._manifest_path(found[-1]), wholetext=True).first()[0])

    def _manifest_path(self, version: int) -> str:
        return os.path.join(self.root, f"{MANIFEST}{version:012d}")

    def read(self, parts: Iterable[str] | None = None) -> DataFrame | None:
        """The newest version, or only some of its parts; None before the first commit."""
        now = self.manifest()
        if now["schema"] is None:
            return None
        schema = T.StructType.fromJson(now["schema"])
        names = now["parts"] if parts is None else [p for p in parts if p in now["parts"]]
        folders = [os.path.join(self.root, now["parts"][p]["folder"]) for p in names]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def commit(self, rows: DataFrame, part_notes: dict[str, object], removed: Iterable[str] = (), notes: dict | None = None) -> None:
        """Replace the parts named in `part_notes` by the rows whose column `part` (string) names them, and drop those `removed`."""
        now, version = self.manifest(), (self.versions() or [0])[-1] + 1
        folder = f"data/{version:012d}-{uuid.uuid4().hex[:8]}"
        rows.hint("rebalance", "part").write.partitionBy("part").parquet(os.path.join(self.root, folder))
        fs, written = self._fs(os.path.join(self.root, folder))
        # a part without rows has no folder
        filled = {s.getPath().getName() for s in fs.listStatus(written)}
        parts = {p: e for p, e in now["parts"].items() if p not in set(removed)}
        old = [e["folder"] for p, e in now["parts"].items() if p not in parts or p in part_notes]
        for part, note in part_notes.items():
            parts.pop(part, None)
            if f"part={part}" in filled:
                parts[part] = {"folder": f"{folder}/part={part}", "notes": note}
        schema = T.StructType([f for f in rows.schema if f.name != "part"]).jsonValue()
        self._write(version, json.dumps({"parts": parts, "schema": schema, "notes": now["notes"] | (notes or {})}))
        self._own.update(e["folder"] for e in parts.values() if e["folder"].startswith(folder))
        self._drop_replaced(old)

    def _write(self, version: int, text: str) -> None:
        """A manifest appears under its name only when it is whole."""
        fs, draft = self._fs(os.path.join(self.root, f"draft-{uuid.uuid4().hex}"))
        out = fs.create(draft)
        out.write(bytearray(text.encode()))
        out.close()
        if not fs.rename(draft, self._fs(self._manifest_path(version))[1]):
            raise RuntimeError(f"{self.root}: version {version} was written by another run")

    def _drop_replaced(self, folders: list[str]) -> None:
        """Delete parts that this object wrote itself and that the last versions no longer name."""
        self._replaced.append(folders)
        if len(self._replaced) >= KEEP_VERSIONS:
            for folder in self._replaced.pop(0):
                if folder in self._own:
                    fs, p = self._fs(os.path.join(self.root, folder))
                    fs.delete(p, True)
                    self._own.remove(folder)


class KeyedTable(PartedTable):
    """Rows with unique keys, in `buckets` parts by a hash of the columns `bucket_by` (some or all of `keys`).

    The number of buckets is that of the first commit. Choose it so that a bucket is a
    file of a few hundred megabytes at most.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], bucket_by: Sequence[str] | None = None, buckets: int = 64):
        super().__init__(spark, root)
        self.keys, self.bucket_by = list(keys), list(bucket_by or keys)
        self.buckets = self.manifest()["notes"].get("buckets", buckets)

    def _bucketed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("part", F.pmod(F.xxhash64(*self.bucket_by), F.lit(self.buckets)).cast("string"))

    def touched(self, rows: DataFrame) -> list[str]:
        """Buckets that the keys of `rows` fall into."""
        return sorted(r["part"] for r in self._bucketed(rows).select("part").distinct().collect())

    def holding(self, keys: DataFrame) -> DataFrame | None:
        """Rows whose `bucket_by` columns occur in `keys`; other buckets are not read."""
        rows = self.read(self.touched(keys))
        return None if rows is None else rows.join(keys.select(*self.bucket_by).distinct(), self.bucket_by, "left_semi")

    def merged(self, stream: str, batch: int) -> bool:
        """Whether this batch of the stream is in the table already."""
        return self.manifest()["notes"].get("batches", {}).get(stream, -1) >= batch

    def upsert(self, changes: DataFrame, batch: int, stream: str = "") -> None:
        """Replace the rows of changed keys and add new ones, unless the batch is in the table already."""
        notes = self.manifest()["notes"]
        if notes.get("batches", {}).get(stream, -1) >= batch:
            return
        parts = self.touched(changes)
        current = self.read(parts)
        if current is not None:
            # held batches are compressed and look small enough to broadcast, however many rows they have
            changes = current.join(changes.select(*self.keys).hint("merge"), self.keys, "left_anti").unionByName(changes)
        self.commit(self._bucketed(changes), dict.fromkeys(parts),
                    notes={"buckets": self.buckets, "batches": notes.get("batches", {}) | {stream: batch}})
