"""Near-duplicate texts: exact set-similarity join and clusters.

A text's shingles are its runs of three consecutive words (a text of fewer
than three words is one shingle, itself).  Two texts are near copies when
the Jaccard index of their shingle sets is at least a threshold ``t``.

Pairs are found with prefix filtering (Chaudhuri et al. 2006), extended to
several common shingles (Wang, Li and Feng, SIGMOD 2012): order all shingles
by how many texts hold them, rarest first.  The sizes of two sets say how many
shingles ``o`` they must share to reach ``t``; the first ``k`` of these lie
among the first ``n - o + k`` shingles of a set of ``n``.  Shingles that no
other text has can't be shared, so they are left out of it.  Each text is
therefore filed, for every size that a near copy can have, under all choices
of ``k`` shingles of that prefix, and the exact Jaccard index of each pair
found this way keeps only true ones.  Templated texts share many single
shingles, but few such choices unless they are near copies.

Clusters are the connected components of "same text or near copy" links
between post ids, found by :mod:`feedlens.operators.components`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.operators.components import component_stars
from feedlens.sources.documents import write_table

def shingles(text: Column) -> Column:
    """Distinct three-word shingles of a space-separated text.

    Built from three shifted copies of the word array zipped together, so
    the lambda reads only its own element (linear in the text length).
    """
    words = F.split(text, " ")
    n = F.size(words)
    k = F.greatest(n - 2, F.lit(0))
    zipped = F.arrays_zip(F.slice(words, 1, k).alias("a"), F.slice(words, 2, k).alias("b"),
                          F.slice(words, 3, k).alias("c"))
    triples = F.transform(zipped, lambda z: F.concat_ws(" ", z["a"], z["b"], z["c"]))
    return F.array_distinct(F.when(n < 3, F.array(text)).otherwise(triples))


def distinct_texts(df: DataFrame, target: str, text: str = "text") -> DataFrame:
    """Distinct non-empty texts with an id, their shingles and their count, stored.

    The ids are unique and stable once stored (they come from
    ``monotonically_increasing_id``, read back from ``target``).
    """
    texts = (df.select(F.col(text).alias("text"))
             .where(F.col("text").isNotNull() & (F.col("text") != ""))
             .distinct()
             .withColumn("text_id", F.monotonically_increasing_id())
             .withColumn("shingles", shingles(F.col("text"))))
    return write_table(texts.withColumn("n", F.size("shingles")), target)


#: SQL: all choices of ``k`` shingles of the prefix ``p``, which has ``own`` more than that.
_CHOICES = """CASE
  WHEN own = 0 THEN array(xxhash64(p))
  WHEN own = 1 THEN transform(sequence(0, k), d -> xxhash64(filter(p, (x, i) -> i <> d)))
  WHEN own = 2 THEN flatten(transform(sequence(0, k), d -> transform(sequence(d + 1, k + 1),
       e -> xxhash64(filter(p, (x, i) -> i <> d AND i <> e)))))
  WHEN k = 2 THEN flatten(transform(p, (a, i) -> transform(slice(p, i + 2, size(p)), b -> xxhash64(array(a, b)))))
  ELSE transform(p, a -> xxhash64(array(a))) END"""


def prefix_keys(texts: DataFrame, threshold: float) -> DataFrame:
    """``(text_id, longer, lo, hi, key)``: what each text is filed under.

    ``lo`` and ``hi`` are the sizes of the smaller and the larger set of a
    pair; ``longer`` says which of the two the text is.
    """
    held = texts.select("text_id", "n", F.explode(F.transform("shingles", lambda s: F.xxhash64(s))).alias("shingle"))
    # A shingle of one text only is in no choice that two texts share.  These come first
    # in the order, so the prefix is as much shorter as the text has more of them.
    holders = held.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    t = float(threshold)
    partners = F.expr(f"""inline(concat(
        transform(sequence(greatest(1, int(ceil(n * {t}D - 1e-9))), n), s -> struct(true AS longer, s AS lo, n AS hi)),
        transform(sequence(n, int(floor(n / {t}D + 1e-9))), s -> struct(false AS longer, n AS lo, s AS hi))))""")
    return (held.join(holders, "shingle").groupBy("text_id", "n")
            .agg(F.sort_array(F.collect_list(F.struct("holders", "shingle")))["shingle"].alias("ordered"))
            .select("text_id", "n", "ordered", partners)
            .withColumn("o", F.expr(f"int(ceil((lo + hi) * {t / (1 + t)!r}D - 1e-9))"))
            .withColumn("own", F.expr("size(ordered) - o")).where("own >= 0")
            # the more shingles may differ, the fewer are taken at once, which bounds the choices
            .withColumn("k", F.expr("""CASE WHEN hi = o THEN o WHEN hi - o = 1 THEN least(o, 6)
                                       WHEN hi - o = 2 THEN least(o, 4) WHEN hi - o <= 8 THEN least(o, 2) ELSE 1 END"""))
            .withColumn("p", F.expr("slice(ordered, 1, own + k)"))
            .select("text_id", "longer", "lo", "hi", F.explode(F.expr(_CHOICES)).alias("key")))


def jaccard(a: Column, b: Column) -> Column:
    inter = F.size(F.array_intersect(a, b))
    return inter / (F.size(a) + F.size(b) - inter)


def near_duplicate_pairs(texts: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Every pair ``(id_a, id_b, text_a, text_b, jaccard)`` of texts with
    Jaccard at least ``threshold``, ``text_a < text_b``.

    ``texts`` is the output of :func:`distinct_texts`.
    """
    keys = prefix_keys(texts, threshold)
    left = keys.where("longer").select("lo", "hi", "key", F.col("text_id").alias("id_a"))
    right = keys.where("NOT longer").select("lo", "hi", "key", F.col("text_id").alias("id_b"))
    candidates = (left.join(right, ["lo", "hi", "key"])
                  .where((F.col("lo") < F.col("hi")) | (F.col("id_a") < F.col("id_b")))
                  .select("id_a", "id_b").distinct())
    # the shingles are made again from the text, which is far shorter to move
    a = texts.select(F.col("text_id").alias("id_a"), F.col("text").alias("t_a"))
    b = texts.select(F.col("text_id").alias("id_b"), F.col("text").alias("t_b"))
    scored = (candidates.join(a, "id_a").join(b, "id_b")
              .withColumns({"s_a": shingles(F.col("t_a")), "s_b": shingles(F.col("t_b"))})
              .select(F.when(F.col("t_a") < F.col("t_b"), F.col("id_a")).otherwise(F.col("id_b"))
                      .alias("id_a"),
                      F.when(F.col("t_a") < F.col("t_b"), F.col("id_b")).otherwise(F.col("id_a"))
                      .alias("id_b"),
                      F.least("t_a", "t_b").alias("text_a"),
                      F.greatest("t_a", "t_b").alias("text_b"),
                      jaccard(F.col("s_a"), F.col("s_b")).alias("jaccard")))
    return scored.where(F.col("jaccard") >= threshold)


def near_duplicate_clusters(posts: DataFrame, texts: DataFrame, pairs: DataFrame,
                            key: str = "tweet_id", text: str = "text") -> DataFrame:
    """Clusters of post ids linked by equal or near-copy texts.

    ``texts`` and ``pairs`` come from :func:`distinct_texts` and
    :func:`near_duplicate_pairs`.  Graph nodes are texts; a post with several
    texts links them (a star to its first text, not all pairs).  The smallest
    post id of each connected component is the ``cluster_id`` of every post
    in it.
    """
    links = (posts.select(F.col(key).alias("post"), F.col(text).alias("text"))
             .where(F.col("text").isNotNull() & (F.col("text") != "")).distinct())
    node_of = links.join(texts.select("text", F.col("text_id").alias("node")), "text")
    first_text = node_of.groupBy("post").agg(F.min("node").alias("first"))
    star = (node_of.join(first_text, "post")
            .where(F.col("node") != F.col("first"))
            .select(F.col("first").alias("src"), F.col("node").alias("dst")))
    near = pairs.select(F.col("id_a").alias("src"), F.col("id_b").alias("dst"))
    components = component_stars(star.unionByName(near))
    in_component = (node_of.join(components, "node", "left")
                    .withColumn("component", F.coalesce("component", "node")))
    smallest = in_component.groupBy("component").agg(F.min("post").alias("cluster_id"))
    clustered = (in_component.join(smallest, "component")
                 .select("post", "cluster_id").distinct())
    sizes = clustered.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("size"))
    return (clustered.join(sizes, "cluster_id").where(F.col("size") >= 2)
            .select(F.col("post").alias(key), "cluster_id", "size"))
