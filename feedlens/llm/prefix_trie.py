"""How conversations share their first turns: a trie of turn sequences as a table.

A node stands for one distinct sequence of first turns.  Its key is a chained
128-bit digest, so a conversation's keys follow from its turns alone and equal
sequences meet in equal keys wherever they are computed.

Nodes that very many conversations run through form the top of the trie.  Their
number is bounded, however large the table.  Every subtree below them is small
and lies whole in one shard.  A shard gives each of its digests a slot by a
minimal perfect hash (level by level as in Limasset et al., "Fast and Scalable
Minimal Perfect Hashing for Massive Key Sets", SEA 2017), holds counts in flat
arrays by slot, and adds them up through the array of parent slots, deepest nodes
first.  The top is added up last in the same way, from the sums of the shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.words import mixed
from feedlens.session import fresh_path

#: Nodes with more conversations than this are at the top, or with more than ``1 / TOP_NODES`` of all
#: turns if that is more, so that the top never has more than ``TOP_NODES`` nodes.
TOP_CONVERSATIONS, TOP_NODES = 256, 1 << 18
#: Turns that a shard holds at once.
SHARD_TURNS = 1 << 20
#: Characters of joined ids handed on as one row.
IDS_CHARS = 1 << 20

NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string")
STEP = ("hi long, lo long, parent_hi long, parent_lo long, conv_id long, depth long, size long, "
        "ends boolean")


class SlotTable:
    """A slot from 0 to n - 1 for each of n distinct digests, given as two columns of 64 bits."""

    def __init__(self, digests: np.ndarray):
        self.levels: list[np.ndarray] = []
        left, placed = digests, 0
        while len(left):
            at = self._places(left, len(self.levels), 2 * len(left))
            alone = np.bincount(at, minlength=2 * len(left)) == 1
            self.levels.append(np.where(alone, np.cumsum(alone) - 1 + placed, -1))
            placed += int(alone.sum())
            left = left[~alone[at]]
        self.digests = np.zeros_like(digests)
        self.digests[self._slots(digests)] = digests

    @staticmethod
    def _places(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        spread = mixed(digests[:, 0] + np.uint64(level)) ^ digests[:, 1]
        return (mixed(spread) % np.uint64(size)).astype(np.int64)

    def _slots(self, digests: np.ndarray) -> np.ndarray:
        slots, open_ = np.full(len(digests), -1), np.arange(len(digests))
        for level, ranks in enumerate(self.levels):
            slots[open_] = ranks[self._places(digests[open_], level, len(ranks))]
            open_ = open_[slots[open_] < 0]
        return slots

    def find(self, digests: np.ndarray) -> np.ndarray:
        """Each digest's slot, or -1 for a digest that has none."""
        slots = self._slots(digests)
        if len(self.digests):
            slots[(self.digests[slots] != digests).any(axis=1)] = -1
        return slots


def _add_up(parent: np.ndarray, depth: np.ndarray, *sums: np.ndarray) -> None:
    """Add every node's sums to its parent's, deepest nodes first."""
    order = np.argsort(-depth, kind="stable")
    for slots in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        slots = slots[parent[slots] >= 0]
        for x in sums:
            np.add.at(x, parent[slots], x[slots])


def _digests(rows: pa.Table, hi: str, lo: str) -> np.ndarray:
    return np.column_stack([rows.column(c).to_numpy() for c in (hi, lo)]).view(np.uint64)


def _hash(ids: list[int]) -> str:
    return hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The chained digest and the text's bytes for each turn, after those of the empty sequence."""
    root = hashlib.blake2b(digest_size=16).digest()
    for batch in batches:
        digests, sizes = [], []
        for turns in batch.column("turns").to_pylist():
            chain, lengths = [root], [0]
            for turn in turns or ():
                role, text = ((turn[k] or "").encode() if turn else b"" for k in ("role", "text"))
                size = len(role).to_bytes(8, "little")
                chain.append(hashlib.blake2b(chain[-1] + size + role + text, digest_size=16).digest())
                lengths.append(len(text))
            digests.append(b"".join(chain))
            sizes.append(np.array(lengths, "<i8").tobytes())
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(digests, pa.binary()),
                                          pa.array(sizes, pa.binary())], names=["conv_id", "digests", "sizes"])


def _steps(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
    """One element per conversation and depth."""
    sizes = [np.frombuffer(x, "<i8") for x in batch.column("sizes").to_pylist()]
    lengths = np.array([len(x) for x in sizes])
    starts = np.cumsum(lengths) - lengths
    digests = np.frombuffer(b"".join(batch.column("digests").to_pylist()), "<i8").reshape(-1, 2)
    depth = np.arange(len(digests)) - np.repeat(starts, lengths)
    parents = np.where((depth > 0)[:, None], np.roll(digests, 1, axis=0), 0)
    return {"hi": digests[:, 0], "lo": digests[:, 1], "parent_hi": parents[:, 0], "parent_lo": parents[:, 1],
            "conv_id": np.repeat(batch.column("conv_id").to_numpy(), lengths), "depth": depth,
            "size": np.concatenate(sizes), "ends": depth == np.repeat(lengths, lengths) - 1}


def _batch(columns: dict[str, np.ndarray], rows: np.ndarray | slice = slice(None)) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({k: pa.array(np.ascontiguousarray(v[rows])) for k, v in columns.items()})


def _all_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            yield _batch(_steps(batch))


def _split(top: np.ndarray, top_conv: np.ndarray, below: bool):
    """Steps below the top with the key of their subtree, or ends of conversations that lie at the top.

    ``top`` holds half of each top node's digest, sorted.  A node below the top may share that half;
    what counts is where a path first leaves the top, which is alike for all who share the path.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            steps = _steps(batch)
            starts = np.flatnonzero(steps["depth"] == 0)
            lengths = np.diff([*starts, len(steps["depth"])])
            left = np.where(np.isin(steps["hi"], top), len(steps["depth"]), steps["depth"])
            leaves_at = np.repeat(np.minimum.reduceat(left, starts), lengths)
            if below:
                first = np.minimum(np.repeat(starts, lengths) + leaves_at, len(left) - 1)
                steps["subtree"] = steps["hi"][first]
                at = np.minimum(np.searchsorted(top, steps["parent_hi"]), max(len(top) - 1, 0))
                has_parent = (steps["depth"] == leaves_at) & (leaves_at > 0)
                steps["top_parent"] = np.where(has_parent, top_conv[at] if len(top) else 0, -1)
                steps["subtree_top"] = steps["depth"] == leaves_at
                yield _batch(steps, steps["depth"] >= leaves_at)
            else:
                ends = {k: steps[k] for k in ("hi", "lo", "conv_id")}
                yield _batch(ends, steps["ends"] & (steps["depth"] < leaves_at))
    return run


def _shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of all subtrees of a shard, from the steps of their conversations."""
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    rows = pa.Table.from_batches(batches)
    digests, conv = _digests(rows, "hi", "lo"), rows.column("conv_id").to_numpy()
    order = np.lexsort((conv, digests[:, 1], digests[:, 0]))
    new = np.concatenate(([True], (np.diff(digests[order], axis=0) != 0).any(axis=1)))
    first, n_convs = order[new], np.diff([*np.flatnonzero(new), len(order)])  # the smallest conversation comes first
    table = SlotTable(digests[first])
    slot = table.find(digests[first])

    def scattered(values: np.ndarray) -> np.ndarray:
        out = np.empty_like(values)
        out[slot] = values
        return out

    def column(name: str) -> np.ndarray:
        return scattered(rows.column(name).to_numpy(zero_copy_only=False)[first])

    depth, members, owner = column("depth"), scattered(n_convs), column("conv_id")
    parent = scattered(table.find(_digests(rows, "parent_hi", "parent_lo")[first]))
    children = np.bincount(parent[parent >= 0], minlength=len(parent))
    leaves, saved = (children == 0).astype(np.int64), (members - 1) * column("size")
    _add_up(parent, depth, leaves, saved)

    ended = order[rows.column("ends").to_numpy(zero_copy_only=False)[order]]
    at = table.find(digests[ended])
    hashes = np.full(len(parent), _hash([]), object)
    for ids, s in zip(np.split(conv[ended], np.flatnonzero(np.diff(at)) + 1), at[np.diff(at, prepend=-1) != 0]):
        hashes[s] = _hash(ids.tolist())
    above = np.where(parent >= 0, owner[parent], column("top_parent"))
    yield pa.RecordBatch.from_arrays(
        [pa.array(owner), pa.array(depth), pa.array(above, mask=(parent < 0) & (depth == 0)), pa.array(members),
         pa.array(children), pa.array(leaves), pa.array(saved), pa.array(hashes, pa.string()),
         pa.array(column("parent_hi")), pa.array(column("parent_lo")), pa.array(column("subtree_top"))],
        names=[*(f.split()[0] for f in NODE.split(", ")), "parent_hi", "parent_lo", "subtree_top"])


def _top(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The top's nodes, from their own counts and the sums of the subtrees below them."""
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    rows = pa.Table.from_batches(batches)
    table = SlotTable(_digests(rows, "hi", "lo"))
    order = np.argsort(table.find(_digests(rows, "hi", "lo")))  # rows by slot
    parent = table.find(_digests(rows, "parent_hi", "parent_lo"))[order]
    owner, depth, members, size, children, leaves, saved = (
        rows.column(c).to_numpy()[order]
        for c in ("conv_id", "depth", "n_convs", "size", "below_children", "below_leaves", "below_saved"))
    children = children + np.bincount(parent[parent >= 0], minlength=len(parent))
    leaves, saved = leaves + (children == 0), saved + (members - 1) * size
    _add_up(parent, depth, leaves, saved)
    yield pa.RecordBatch.from_arrays(
        [pa.array(owner), pa.array(depth), pa.array(owner[parent], mask=parent < 0), pa.array(members),
         pa.array(children), pa.array(leaves), pa.array(saved), rows.column("ends_sha256").take(order).combine_chunks()],
        names=[f.split()[0] for f in NODE.split(", ")])


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of a node's ids as text; rows come sorted by node and id."""
    for batch in batches:
        if not batch.num_rows:
            continue
        hi, lo, conv = (batch.column(c).to_numpy() for c in ("hi", "lo", "conv_id"))
        ends = [*(np.flatnonzero((np.diff(hi) != 0) | (np.diff(lo) != 0)) + 1), len(hi)]
        step = IDS_CHARS // 20
        runs = [(i, min(i + step, end)) for start, end in zip([0, *ends], ends) for i in range(start, end, step)]
        first, last = np.array([i for i, _ in runs]), np.array([j - 1 for _, j in runs])
        yield pa.RecordBatch.from_arrays(
            [pa.array(hi[first]), pa.array(lo[first]), pa.array(conv[first]), pa.array(conv[last]),
             pa.array([",".join(map(str, conv[i:j].tolist())) for i, j in runs])],
            names=["hi", "lo", "first", "last", "ids"])


def _hashed_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of each node's joined runs, which come in order; no run is kept."""
    node, state = None, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"hi": [node[0]], "lo": [node[1]], "ends_sha256": [state.hexdigest()]})

    for batch in batches:
        for hi, lo, ids in zip(*(batch.column(c).to_pylist() for c in ("hi", "lo", "ids"))):
            if (hi, lo) == node:
                state.update(b",")
            else:
                if node:
                    yield row()
                node, state = (hi, lo), hashlib.sha256()
            state.update(ids.encode())
    if node:
        yield row()


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def prefix_trie(conversations: DataFrame, id_col: str = "conv_id", turns_col: str = "turns",
                top_conversations: int = TOP_CONVERSATIONS) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty sequence on.

    ``conversations`` has an integer id and an array of turns with ``role`` and
    ``text``.  Each node has ``conv_id``, its smallest member; ``depth``;
    ``parent_conv_id``, its parent's ``conv_id`` (null for the root); ``n_convs``,
    the conversations that start with it; ``n_children``; ``n_leaves``, the
    childless nodes of its subtree; ``saved_tokens``, the bytes of text that
    storing each node of its subtree once would save; and ``ends_sha256``, the
    SHA-256 of the comma-joined ids of the conversations that end there.

    Null roles, texts and turns count as empty.  A conversation with a null or
    empty array ends at the root.  Repeated ids count as often as they occur, and
    rows with a null id are left out.  An empty table gives no nodes.  Other
    columns are not read.  ``top_conversations`` only moves work between tasks.
    """
    spark = conversations.sparkSession
    paths = _stored(conversations.where(F.col(id_col).isNotNull())
                    .select(F.col(id_col).cast("long").alias("conv_id"), F.col(turns_col).alias("turns"))
                    .mapInArrow(_paths, "conv_id long, digests binary, sizes binary"), "conversation-paths")
    steps = paths.mapInArrow(_all_steps, STEP)
    n_steps = paths.agg(F.coalesce(F.sum(F.length("sizes") / 8), F.lit(0)).cast("long")).first()[0]

    shared = max(top_conversations, n_steps // TOP_NODES)
    top = _stored(steps.groupBy("hi", "lo")
                  .agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"),
                       *(F.any_value(c).alias(c) for c in ("parent_hi", "parent_lo", "depth", "size")))
                  .where(F.col("n_convs") > shared), "trie-top")
    known = top.select("hi", "conv_id").orderBy("hi").toArrow()  # TOP_NODES rows at most
    top_keys, top_conv = (known.column(c).to_numpy() for c in ("hi", "conv_id"))

    below = paths.mapInArrow(_split(top_keys, top_conv, True),
                             f"{STEP}, subtree long, top_parent long, subtree_top boolean")
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n_steps // SHARD_TURNS))
    nodes = _stored(below.repartition(shards, "subtree").mapInArrow(
        _shard, f"{NODE}, parent_hi long, parent_lo long, subtree_top boolean"), "trie-nodes")

    sums = (nodes.where("subtree_top and depth > 0").groupBy(F.col("parent_hi").alias("hi"), F.col("parent_lo").alias("lo"))
            .agg(F.count(F.lit(1)).alias("below_children"), F.sum("n_leaves").alias("below_leaves"),
                 F.sum("saved_tokens").alias("below_saved")))
    ends = (paths.mapInArrow(_split(top_keys, top_conv, False), "hi long, lo long, conv_id long")
            .repartitionByRange("hi", "lo", "conv_id").sortWithinPartitions("hi", "lo", "conv_id")
            .mapInArrow(_joined_ids, "hi long, lo long, first long, last long, ids string")
            .repartition("hi", "lo").sortWithinPartitions("hi", "lo", "first", "last")
            .mapInArrow(_hashed_ids, "hi long, lo long, ends_sha256 string"))
    top_nodes = (top.join(sums, ["hi", "lo"], "left").join(ends, ["hi", "lo"], "left")
                 .fillna(0, ["below_children", "below_leaves", "below_saved"]).fillna(_hash([]), ["ends_sha256"])
                 .coalesce(1).mapInArrow(_top, NODE))
    return nodes.select(*top_nodes.columns).unionByName(top_nodes)


def gathered_turns(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                   text_col: str = "text") -> DataFrame:
    """One row per conversation, ``(conv_id, turns)``, from a table with one row per turn.

    Turns are ordered by number, null first; turns of equal number by role, then
    by text.  Null roles and texts become empty.  Repeated turns stay.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    ordered = F.sort_array(F.collect_list(F.struct(F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text"))))
    return (turns.groupBy(F.col(id_col).alias("conv_id")).agg(ordered.alias("turns"))
            .withColumn("turns", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))))
