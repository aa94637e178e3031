"""Updates, deletes and upserts as table-to-table transforms.

Stored tables are immutable Parquet folders, so a mutation reads the current
table and writes the changed table to a new location; it refuses to write
over its own input (which would delete the data before it is read).  The
matched/modified/deleted counts are gathered with ``observe`` during that
single write, so reporting them costs no extra pass.

"First document" means the smallest ``(tweet_id, _row_id)``; it is found by
a global top-1 (a one-row result) and applied with a broadcast join on the
unique ``_row_id``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from feedlens.operators.slots import taken_slots, with_slot_taken
from feedlens.sources.documents import ROW_ID, write_table

#: Updated keys are many, so their slots are too: some 40 megabytes at most once broadcast.
KEY_WORD_BITS = 20
FIRST_ORDER = ("tweet_id", ROW_ID)


@dataclass
class MutationResult:
    table: DataFrame
    matched: int = 0
    modified: int = 0
    deleted: int = 0


def _truthy(p: Column) -> Column:
    return F.coalesce(p, F.lit(False))


def _first_id(docs: DataFrame, predicate: Column, order=FIRST_ORDER) -> DataFrame:
    """The ``_row_id`` of the first matching document (zero or one row)."""
    return (docs.where(_truthy(predicate)).orderBy(*order).limit(1)
            .select(F.col(ROW_ID).alias("__hit_id"), F.lit(True).alias("__hit")))


def _with_fields(docs: DataFrame, values: dict[str, Column]) -> DataFrame:
    """Add the update's fields as typed NULL columns where they are absent."""
    missing = {}
    for name, value in values.items():
        if name not in docs.columns:
            dtype = docs.select(value.alias("v")).schema["v"].dataType
            missing[name] = F.lit(None).cast(dtype)
    return docs.withColumns(missing) if missing else docs


def update_first(docs: DataFrame, predicate: Column, values: dict[str, Column],
                 target: str) -> MutationResult:
    """Set ``values`` on the first matching document; others unchanged.

    Fields the table lacks are added, NULL on every other document.
    ``modified`` is 1 only if a value actually changed, so a repeat run
    reports matched 1, modified 0 and writes the same rows.
    """
    docs = _with_fields(docs, values)
    hit_ids = F.broadcast(_first_id(docs, predicate))
    joined = docs.join(hit_ids, docs[ROW_ID] == hit_ids["__hit_id"], "left")
    hit = _truthy(F.col("__hit"))
    changed = None
    for name, value in values.items():
        diff = ~F.col(name).eqNullSafe(value)
        changed = diff if changed is None else (changed | diff)
    obs = Observation("update_first")
    out = (joined.observe(obs, F.count_if(hit).alias("matched"),
                          F.count_if(hit & changed).alias("modified"))
           .select(*[F.when(hit, values[c]).otherwise(F.col(c)).alias(c)
                     if c in values else F.col(c) for c in docs.columns]))
    stored = write_table(out, target)
    m = obs.get
    return MutationResult(stored, matched=m["matched"], modified=m["modified"])


def update_all(docs: DataFrame, predicate: Column, values: dict[str, Column],
               target: str) -> MutationResult:
    """Set ``values`` on every matching document."""
    docs = _with_fields(docs, values)
    hit = _truthy(predicate)
    changed = None
    for name, value in values.items():
        diff = ~F.col(name).eqNullSafe(value)
        changed = diff if changed is None else (changed | diff)
    obs = Observation("update_all")
    out = (docs.observe(obs, F.count_if(hit).alias("matched"),
                        F.count_if(hit & changed).alias("modified"))
           .select(*[F.when(hit, values[c]).otherwise(F.col(c)).alias(c)
                     if c in values else F.col(c) for c in docs.columns]))
    stored = write_table(out, target)
    m = obs.get
    return MutationResult(stored, matched=m["matched"], modified=m["modified"])


def delete_all(docs: DataFrame, predicate: Column, target: str) -> MutationResult:
    """Remove every document the predicate holds for (NULL keeps the row)."""
    hit = _truthy(predicate)
    obs = Observation("delete_all")
    out = docs.observe(obs, F.count_if(hit).alias("deleted")).where(~hit)
    stored = write_table(out, target)
    return MutationResult(stored, deleted=obs.get["deleted"])


def delete_first(docs: DataFrame, predicate: Column, target: str) -> MutationResult:
    """Remove the first matching document only; its repeats stay."""
    first = F.broadcast(_first_id(docs, predicate))
    joined = docs.join(first, docs[ROW_ID] == first["__hit_id"], "left")
    hit = _truthy(F.col("__hit"))
    obs = Observation("delete_first")
    kept = (joined.observe(obs, F.count_if(hit).alias("deleted"))
            .where(~hit).select(*[F.col(f"`{c}`") for c in docs.columns]))
    stored = write_table(kept, target)
    return MutationResult(stored, deleted=obs.get["deleted"])


def latest_per_key(events: DataFrame, key: str, order: list[str],
                   values: list[str]) -> DataFrame:
    """The greatest event of each key under ``order`` (lexicographic).

    A grouped ``max`` over a record of the order columns followed by the
    values: partial maxima are combined map-side, so a key with very many
    events costs one record per input partition, and repeated deliveries of
    one event change nothing.  Event order and batching do not matter.
    """
    rec = F.struct(*[F.col(c) for c in order], *[F.col(v) for v in values])
    return (events.groupBy(key).agg(F.max(rec).alias("__latest"))
            .select(key, *[F.col("__latest")[c].alias(c) for c in order + values
                           if c != key]))


def with_updates(docs: DataFrame, updates: DataFrame, key: str, assignments: dict[str, Column],
                 seen: Observation | None = None) -> DataFrame:
    """Left-join per-key updates onto the documents and set fields.

    ``updates`` holds at most one row per key.  ``assignments`` maps a
    document field to its new value, evaluated over the joined row; the
    value applies only where an update exists, other documents keep the
    old value or (for new fields) get NULL.  ``seen`` observes how many
    documents an update matched.
    """
    upd = updates.withColumn("__has_update", F.lit(True))
    upd_cols = [c for c in upd.columns if c != key]
    renamed = upd.select(F.col(key).alias("__key"),
                         *[F.col(c).alias(f"__u_{c}") for c in upd_cols])
    joined = docs.join(renamed, docs[key] == renamed["__key"], "left")
    has = _truthy(F.col("__u___has_update"))
    out_cols = []
    for c in docs.columns:
        if c in assignments:
            out_cols.append(F.when(has, assignments[c]).otherwise(F.col(c)).alias(c))
        else:
            out_cols.append(F.col(c))
    for c, value in assignments.items():
        if c not in docs.columns:
            out_cols.append(F.when(has, value).alias(c))
    if seen is not None:
        joined = joined.observe(seen, F.count_if(has).alias("matched"))
    return joined.select(*out_cols)


def with_sparse_updates(docs: DataFrame, changes: list[tuple[DataFrame, dict[str, Column]]], key: str,
                        path: str) -> DataFrame:
    """Several :func:`with_updates` in turn, for updates that leave most documents alone.

    Only documents whose key may be among the updates are moved to them; the
    others are read where they lie.  ``path`` receives the slots of the keys.
    """
    hashed = F.xxhash64(F.col(key).cast("string"))
    keys = reduce(DataFrame.union, (updates.select(hashed.alias("key")) for updates, _ in changes))
    marked = with_slot_taken(docs, hashed, taken_slots(keys, path, KEY_WORD_BITS), "__updated", KEY_WORD_BITS)
    moved = marked.where("__updated").drop("__updated")
    for updates, assignments in changes:
        moved = with_updates(moved, updates, key, assignments)
    alone = marked.where("not __updated").drop("__updated")
    return moved.unionByName(alone, allowMissingColumns=True)


def upsert_fields(docs: DataFrame, updates: DataFrame, key: str,
                  assignments: dict[str, Column], target: str) -> MutationResult:
    """Store the documents as :func:`with_updates` sets their fields."""
    obs = Observation("upsert")
    stored = write_table(with_updates(docs, updates, key, assignments, obs), target)
    return MutationResult(stored, matched=obs.get["matched"])


def updated(name: str) -> Column:
    """Inside :func:`upsert_fields` assignments: a column of the update."""
    return F.col(f"__u_{name}")
