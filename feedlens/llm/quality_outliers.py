"""Quality rules for texts: fixed limits, then robust multivariate outliers.

A text fails the fixed limits if it has too few words, or if too many of its
words lie in eight-word windows that occur in it more than once.  The others
are judged against texts of the same language and source, against all texts of
the language where those are few, and else against all texts: their statistics
(word length, symbols, punctuation, capitals, repetition) are transformed to
about even spread, the minimum covariance determinant gives a centre and
covariance that outliers can't shift, and texts too far from the centre by
Mahalanobis distance are rejected.

The estimate follows the deterministic variant of the method (Hubert,
Rousseeuw, Verdonck 2012): several robust starts, each improved by
concentration steps that keep the closest share of texts and estimate anew,
until the determinant stops falling.  Everything is built from SQL functions;
only the small table of statistics is read again by the steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.session import fresh_path

WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PCT = 30
#: Share of texts that the covariance is taken over.
CORE_SHARE = 0.75
#: Texts with fewer peers are compared with all texts of their language, or with all texts.
MIN_GROUP = 100
#: Distance, in robust standard deviations, beyond which a text is rejected.
MAX_DISTANCE = 8.0
#: Words of ordinary text that soften the statistics of short texts.
PRIOR_WORDS = 100

#: Each statistic and the standard deviation it is always granted.
FEATURES = {"word_length": 0.1, "symbols": 0.3, "marks": 0.2, "capitals": 0.3, "repetition": 0.1}
_NAMES = list(FEATURES)
_PAIRS = [(i, j) for i in range(len(_NAMES)) for j in range(i + 1)]
_STARTS = 3


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def text_statistics(docs: DataFrame, text_col: str, keep: list[Column]) -> DataFrame:
    """``keep`` and counts of each text; a null text has none of anything.

    ``n_words`` and ``word_chars`` count runs other than ASCII white space and
    their characters, ``n_dup_lines`` lines with a word that repeat an earlier
    line, ``n_repeat_words`` words in windows of eight words found twice or
    more, the first included.
    """
    rows = docs.select(*keep, F.coalesce(F.col(text_col), F.lit("")).alias("body"))
    rows = rows.select(
        *(c for c in rows.columns if c != "body"),
        F.array_remove(F.split("body", r"[\x20\x09-\x0D]+"), "").alias("words"),
        F.filter(F.split("body", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.regexp_replace("body", r"[^\p{Punct}\p{Lu}]+", "").alias("signs"))
    rows = rows.select(
        *(c for c in rows.columns if c not in ("words", "lines", "signs")), "words",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.concat_ws("", "words")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("signs", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace("signs", r"\p{Lu}+", "")).cast("long").alias("n_marks"),
        F.length(F.regexp_replace("signs", r"\p{Punct}+", "")).cast("long").alias("n_capitals"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"))
    # three overlapping runs of three words make up a window of eight
    rows = rows.withColumn("runs", F.transform("words", lambda w, i: F.xxhash64(
        w, F.get("words", i + 1), F.get("words", i + 2)))).drop("words")
    rows = rows.withColumn("windows", F.transform(
        F.slice("runs", 1, F.greatest(F.size("runs") - (WINDOW - 1), F.lit(0))),
        lambda run, i: F.xxhash64(run, F.get("runs", i + 3), F.get("runs", i + WINDOW - 3)))).drop("runs")
    # repeated windows stand next to each other once sorted
    ordered = F.when(F.size(F.array_distinct("windows")) < F.size("windows"),
                     F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    rows = rows.withColumn("ordered", ordered).drop("windows")
    repeated = F.filter("ordered", lambda x, i: F.coalesce(x["h"] == F.get("ordered", i - 1)["h"], F.lit(False))
                        | F.coalesce(x["h"] == F.get("ordered", i + 1)["h"], F.lit(False)))
    rows = rows.withColumn("starts", F.sort_array(F.transform(repeated, lambda x: x["i"]))).drop("ordered")
    # each window adds the words up to the next repeated one
    reach = F.transform("starts", lambda at, i: F.least(
        F.lit(WINDOW), F.coalesce(F.get("starts", i + 1) - at, F.lit(WINDOW))))
    covered = F.aggregate(reach, F.lit(0).cast("long"), lambda n, x: n + x)
    return rows.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0))).drop("starts")


def features(rows: DataFrame) -> DataFrame:
    """Statistics of about even spread, whatever the length of the text."""
    n = F.col("n_words") + PRIOR_WORDS
    return rows.withColumns({
        "word_length": (F.col("word_chars") + 5 * PRIOR_WORDS) / n,
        "symbols": F.log1p(100 * F.col("n_symbols") / n),
        "marks": F.log1p((F.col("n_marks") + 0.15 * PRIOR_WORDS) * 10 / n),
        "capitals": F.log1p((F.col("n_capitals") + 0.1 * PRIOR_WORDS) * 10 / n),
        "repetition": F.sqrt(F.col("n_repeat_words") / n)})


def _estimate(core: DataFrame) -> DataFrame:
    """Centre, Cholesky factor and log determinant for each group and start."""
    moments = [F.avg(x).alias(f"m{i}") for i, x in enumerate(_NAMES)]
    moments += [(F.covar_pop(_NAMES[i], _NAMES[j]) + (FEATURES[_NAMES[i]] ** 2 if i == j else 0.0)).alias(f"c{i}{j}")
                for i, j in _PAIRS]
    out = core.groupBy("peers", "start").agg(*moments)
    for i, j in _PAIRS:
        left = F.col(f"c{i}{j}")
        for k in range(j):
            left = left - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
        out = out.withColumn(f"l{i}{j}", F.sqrt(left) if i == j else left / F.col(f"l{j}{j}"))
    spread = sum((F.log(F.col(f"l{i}{i}")) for i in range(len(_NAMES))), F.lit(0.0))
    return out.select("peers", "start", *(f"m{i}" for i in range(len(_NAMES))),
                      *(f"l{i}{j}" for i, j in _PAIRS), (2 * spread).alias("log_det"))


def _distance() -> Column:
    """Squared Mahalanobis distance of a row joined with its estimate."""
    scaled: list[Column] = []
    for i, x in enumerate(_NAMES):
        left = F.col(x) - F.col(f"m{i}")
        for k in range(i):
            left = left - F.col(f"l{i}{k}") * scaled[k]
        scaled.append(left / F.col(f"l{i}{i}"))
    return sum((x * x for x in scaled), F.lit(0.0))


def _closest(rows: DataFrame) -> DataFrame:
    """Rows within the core share of their group by ``distance``."""
    limits = rows.groupBy("peers", "start").agg(
        F.percentile_approx("distance", F.lit(CORE_SHARE), 10_000).alias("most"))
    return rows.join(limits, ["peers", "start"]).where(F.col("distance") <= F.col("most"))


def covariance_estimates(rows: DataFrame) -> DataFrame:
    """The minimum covariance determinant estimate of each group ``peers`` of ``rows``."""
    quartiles = rows.groupBy("peers").agg(*(
        F.percentile_approx(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), 10_000).alias(f"q_{x}")
        for x in _NAMES))
    from_median = [F.abs(F.col(x) - F.col(f"q_{x}")[1])
                   / F.greatest((F.col(f"q_{x}")[2] - F.col(f"q_{x}")[0]) / 1.349, F.lit(FEATURES[x]))
                   for x in _NAMES]
    norms = [sum((x * x for x in from_median), F.lit(0.0)), F.greatest(*from_median),
             sum(from_median, F.lit(0.0))]
    started = (rows.join(quartiles, "peers")
               .select("peers", *_NAMES, F.posexplode(F.array(*norms)).alias("start", "distance")))
    starts = rows.select("peers", *_NAMES, F.explode(F.sequence(F.lit(0), F.lit(_STARTS - 1))).alias("start"))
    best = _stored(_estimate(_closest(started)), "estimates")
    while True:
        near = _closest(starts.join(best, ["peers", "start"]).withColumn("distance", _distance())
                        .select("peers", "start", *_NAMES, "distance"))
        new = _stored(_estimate(near), "estimates")
        before = best.select("peers", "start", F.col("log_det").alias("before"))
        fell = new.join(before, ["peers", "start"]).where(F.col("log_det") < F.col("before") - 1e-3)
        best = new
        if not fell.limit(1).count():
            break
    columns = [c for c in best.columns if c != "peers"]
    return (best.groupBy("peers").agg(F.min_by(F.struct(*columns), F.struct("log_det", "start")).alias("e"))
            .select("peers", "e.*"))


def _peers(judged: DataFrame) -> DataFrame:
    """What each group of ``judged`` is compared with, ``peers``, and all estimates it ``informs``."""
    groups = _stored(judged.groupBy("own_peers", "language").agg(F.count(F.lit(1)).alias("n")), "text-groups")
    languages = groups.groupBy("language").agg(F.sum("n").alias("of_language"), F.min("n").alias("least"))
    few = bool(languages.where(F.col("of_language") < MIN_GROUP).limit(1).count())
    own, language = F.col("n") >= MIN_GROUP, F.col("of_language") >= MIN_GROUP
    return groups.join(languages, "language").select(
        "own_peers", "language",
        F.when(own, F.col("own_peers")).when(language, F.col("language")).otherwise("all").alias("peers"),
        F.array_compact(F.array(
            F.when(own, F.col("own_peers")),
            F.when(language & (F.col("least") < MIN_GROUP), F.col("language")),
            F.when(F.lit(few), F.lit("all")))).alias("informs"))


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  source_col: str = "source") -> DataFrame:
    """One row per row of ``docs``: id, ``text_hash``, counts, ``base_failed``, ``distance``, ``kept``.

    ``text_hash`` tells texts with the same id apart.  The counts are those of
    :func:`text_statistics`.  ``distance`` is null only where the fixed limits
    reject.  A null or empty text has no words and is rejected; a null
    language or source is a group like any other; repeated rows are judged
    alike.  Other columns are not read.
    """
    counted = text_statistics(docs, text_col, [
        F.monotonically_increasing_id().alias("row_id"), F.col(id_col).alias("id"),
        F.xxhash64(text_col).alias("text_hash"),
        F.to_json(F.struct(F.col(lang_col).alias("lang"), F.col(source_col).alias("source"))).alias("own_peers"),
        F.concat(F.lit("language "), F.to_json(F.struct(F.col(lang_col).alias("lang")))).alias("language")])
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PCT * F.col("n_words"))
    counted = _stored(features(counted.withColumn("base_failed", failed)), "text-statistics")

    judged = counted.where(~F.col("base_failed"))
    judged = _stored(judged.join(_peers(judged), ["own_peers", "language"])
                     .select("row_id", "peers", "informs", *_NAMES), "judged-texts")
    estimates = covariance_estimates(judged.select(F.explode("informs").alias("peers"), *_NAMES))
    distances = judged.join(estimates, "peers").select("row_id", F.sqrt(_distance()).alias("distance"))
    return counted.join(distances, "row_id", "left").select(
        F.col("id").alias(id_col), "text_hash", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "distance",
        (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= MAX_DISTANCE)).alias("kept"))
