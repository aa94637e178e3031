"""Appending successive raw exports to a stored table, each row once.

The stored table is a Parquet folder with one sub-folder per export
(``export=<id>``).  Loading an export keeps its distinct rows that no other
export already stored (rows compared on every column, NULLs equal, NaN as
NULL) and overwrites that export's own sub-folder, so loading it again
gives the same rows.  Each stored row carries a SHA-256 digest of its
values, so checking a new export against everything stored reads that one
column rather than whole rows, and moves only digests that the export may
hold too.  Within an export, rows that nothing repeats stay in place.  A ledger folder records finished exports; after a
stop, loads resume with the exports not in the ledger, and a half-written
sub-folder is never read and is simply written again.  One loader should run at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators.slots import taken_slots, with_repeats_marked, with_slot_taken
from feedlens.session import fresh_path, path_exists
from feedlens.sources.tables import nan_to_null

PART = "export"
DIGEST = "_row_digest"
MAY_REPEAT = "__may_repeat"


class IncrementalTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.rows_path = f"{root}/rows"
        self.ledger_path = f"{root}/_ledger"

    def done(self) -> set[str]:
        """Ids of exports whose load finished."""
        return set(self._folders())

    def _folders(self) -> dict[str, str]:
        """The folder that holds each finished export's rows."""
        if not path_exists(self.spark, self.ledger_path):
            return {}
        ledger = self.spark.read.schema(f"{PART} string, folder string").parquet(self.ledger_path)
        return {r[PART]: r.folder for r in ledger.where("folder is not null").collect()}

    def _stored(self, exclude: str | None = None) -> DataFrame | None:
        """Rows of finished exports only: a folder left half-written by a
        stop belongs to an unfinished export and is not read."""
        paths = [f"{self.rows_path}/{folder}" for i, folder in sorted(self._folders().items()) if i != exclude]
        return self.spark.read.parquet(*paths) if paths else None

    def rows(self) -> DataFrame | None:
        """The stored rows of finished exports, without bookkeeping columns."""
        stored = self._stored()
        return None if stored is None else stored.drop(DIGEST)

    def load(self, export_id: str, export: DataFrame, force: bool = False) -> bool:
        """Store an export's new rows; False if it was already loaded."""
        if not force and export_id in self.done():
            return False
        rows = nan_to_null(export)
        digest = F.sha2(F.to_json(F.struct(*[F.col(f"`{c}`") for c in rows.columns]),
                                    {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}), 256)
        marked = with_repeats_marked(rows, fresh_path(self.spark, "repeated-rows"), MAY_REPEAT)
        alone, repeated = (marked.where(c).drop(MAY_REPEAT).withColumn(DIGEST, digest)
                           for c in (~F.col(MAY_REPEAT), F.col(MAY_REPEAT)))
        new = alone.unionByName(repeated.dropDuplicates([DIGEST]))
        others = self._stored(exclude=export_id)
        if others is not None:
            hashed = F.xxhash64(DIGEST)
            own = taken_slots(rows.select(digest.alias(DIGEST)).select(hashed.alias("digest")),
                              fresh_path(self.spark, "export-digests"))
            known = with_slot_taken(others.select(DIGEST), hashed, own, "__known").where("__known").select(DIGEST)
            new = new.join(known, DIGEST, "left_anti")
        # a forced reload writes beside the rows it replaces, which count until it has finished
        folder = f"load-{uuid.uuid4().hex}"
        new.write.option("compression", "zstd").parquet(f"{self.rows_path}/{folder}")
        (self.spark.createDataFrame([(folder,)], "folder string").coalesce(1)
         .withColumn("loaded_at", F.current_timestamp())
         .write.mode("overwrite").parquet(f"{self.ledger_path}/{PART}={export_id}"))
        return True

    def load_all(self, exports: list[tuple[str, DataFrame]]) -> DataFrame:
        """Load the exports in order, skipping finished ones; return the rows."""
        for export_id, export in exports:
            self.load(export_id, export)
        return self.rows()
