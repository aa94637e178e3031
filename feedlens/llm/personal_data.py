"""Personal data in texts: fixed patterns, and identifiers found by their context.

Fixed patterns find e-mail addresses, IP addresses, card numbers and phone
numbers.  They are the seeds of a bootstrap: the two words before a seed form
a lexical pattern ("call me"), and what follows the same words elsewhere, one
word or digit groups joined by spaces, is an instance of it.  Patterns and instances form a graph that is
scored in turns: a pattern is worth the mean score of its instances, an
instance the chance that one of its patterns is right; seeds stay at 1.  When
scores settle, patterns that are worth enough and that enough different seeds
support name their other instances as personal data, such as a phone number
without its prefix.

All of it is SQL functions.  A match's place in the text comes from the
lengths of the texts between matches, in characters (code points).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.session import fresh_path

KINDS = ["email", "ip", "card", "phone"]

# A match starts where a run of its characters starts or the last match ended,
# so that long runs are read once.
_LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A whole word that holds a digit or an at sign.
TOKEN = r"(?<![^\x20\x09-\x0D])(?=[^\x20\x09-\x0D]*[0-9@])[^\x20\x09-\x0D]++"
_INSTANCES = "array<struct<context:string,kind:int,start:int,end:int,token:string>>"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

#: Different seeds that must support a pattern, and the score it must reach.
MIN_SEEDS = 3
MIN_SCORE = 0.8
#: Digits a token needs to be an identifier, unless it holds an at sign, and the most of joined groups.
MIN_DIGITS = 6
MAX_DIGITS = 15

#: A word from its first letter or digit to its last, with the brackets of a short group such as an area code.
_CORE = rf"(?:\([0-9]{{1,{MIN_DIGITS - 1}}}\)|[\p{{L}}\p{{N}}])(?:.*[\p{{L}}\p{{N}}])?"
#: Digit groups that another may follow, and that may follow another.
_OPEN_GROUP = r"^[^\p{L}\p{N}]*[0-9](?:[0-9().-]*[0-9)])?$"
_NEXT_GROUP = r"^\(?[0-9][0-9().-]*[^\p{L}\p{N}]*$"


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def places(text: Column, pattern: str) -> Column:
    """Matches of ``pattern``: an array of ``(start, end, match, before)``.

    ``before`` holds the last characters between the match and the one before it.
    """
    empty = F.array().cast("array<struct<start:int,end:int,match:string,before:string>>")
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), 0).alias("match"))

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        found = F.array(F.struct(start.alias("start"), end.alias("end"), pair["match"].alias("match"),
                                 F.right(pair["gap"], F.lit(80)).alias("before")))
        return F.struct(end.alias("at"), F.when(end.isNotNull(), F.concat(state["found"], found))
                        .otherwise(state["found"]).alias("found"))

    return F.aggregate(pairs, F.struct(F.lit(0).alias("at"), empty.alias("found")), step, lambda s: s["found"])


def _passes_luhn(digits: Column) -> Column:
    """Whether every second digit from the right, doubled, gives a sum that ends in 0."""
    def value(i: Column) -> Column:
        digit = F.substring(F.reverse(digits), i, F.lit(1)).cast("int")
        doubled = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return F.when(i % 2 == 0, doubled).otherwise(digit)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda n, i: n + value(i)) % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return match.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), _passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def _seeds(text: Column) -> Column:
    """All valid matches of the fixed patterns: an array of ``(kind, start, end, match)``."""
    def of(number: int, kind: str) -> Column:
        valid = F.filter(places(text, PATTERNS[kind]), lambda x: _valid(kind, x["match"]))
        return F.transform(valid, lambda x: F.struct(
            F.lit(number).alias("kind"), x["start"].alias("start"), x["end"].alias("end"), x["match"].alias("match")))
    none = F.array().cast("array<struct<kind:int,start:int,end:int,match:string>>")
    mail = F.when(text.contains("@"), of(0, "email")).otherwise(none)
    rest = F.when(text.rlike("[0-9]"), F.concat(*(of(i, KINDS[i]) for i in (1, 2, 3)))).otherwise(none)
    return F.concat(mail, rest)


def _n_digits(text: Column) -> Column:
    return F.regexp_count(text, F.lit("[0-9]"))


def _tokens(text: Column) -> Column:
    """Words with a digit or an at sign: an array of ``(start, end, token, context, open, next)``.

    ``open`` marks a digit group that the next word may carry on, ``next`` one
    that may carry on the word before it.
    """
    def named(x: Column) -> Column:
        core = F.regexp_extract(x["match"], _CORE, 0)
        start = x["start"] + F.instr(x["match"], core) - 1
        context = F.lower(F.regexp_extract(
            x["before"], r"(?:^|[\x20\x09-\x0D])([^\x20\x09-\x0D]+[\x20\x09-\x0D]+[^\x20\x09-\x0D]+)[\x20\x09-\x0D]+$", 1))
        return F.struct(start.alias("start"), (start + F.length(core)).alias("end"), core.alias("token"),
                        F.regexp_replace(context, r"[\x20\x09-\x0D]+", " ").alias("context"),
                        (x["match"].rlike(_OPEN_GROUP) & (_n_digits(core) < MIN_DIGITS)).alias("open"),
                        (x["before"].rlike(r"^\x20+$") & x["match"].rlike(_NEXT_GROUP)).alias("next"))
    none = F.array().cast("array<struct<start:int,end:int,token:string,context:string,open:boolean,next:boolean>>")
    return F.when(text.rlike("[0-9@]"), F.transform(places(text, TOKEN), named)).otherwise(none)


def _instances(tokens: Column, seeds: Column) -> Column:
    """What follows two words: an array of ``(context, kind, start, end, token)``.

    Each seed is one instance, however many words it spans.  Elsewhere a token
    is one, with the digit groups that carry it on; its ``kind`` is null.
    """
    def within(x: Column) -> Column:
        return F.filter(seeds, lambda s: (s["start"] < x["end"]) & (s["end"] > x["start"]))

    def instance(x: Column, kind: Column, at: Column, end: Column, token: Column) -> Column:
        return F.struct(x["context"].alias("context"), kind.cast("int").alias("kind"), at.alias("start"),
                        end.alias("end"), F.lower(token).alias("token"))

    def carried_on(state: Column, x: Column) -> Column:
        token = F.concat_ws(" ", state["token"], x["token"])
        joined = (state["open"] & x["next"] & (_n_digits(token) <= MAX_DIGITS) & (F.size(within(x)) == 0))
        return F.struct(F.when(joined, x["end"]).otherwise(state["end"]).alias("end"),
                        F.when(joined, token).otherwise(state["token"]).alias("token"),
                        (joined & x["open"]).alias("open"))

    def of(x: Column, i: Column) -> Column:
        known = within(x)
        # a seed that began in an earlier word has that word's context
        begun = F.filter(known, lambda s: F.coalesce(F.get(tokens, i - 1)["end"] <= s["start"], F.lit(True)))
        whole = F.aggregate(F.slice(tokens, i + 2, F.lit(MAX_DIGITS - 1)),
                            F.struct(x["end"].alias("end"), x["token"].alias("token"), x["open"].alias("open")),
                            carried_on, lambda state: F.array(
                                instance(x, F.lit(None), x["start"], state["end"], state["token"])))
        return F.when(x["context"] == "", F.array().cast(_INSTANCES)).when(F.size(known) == 0, whole).otherwise(
            F.transform(begun, lambda s: instance(x, s["kind"], s["start"], s["end"], s["match"])))

    return F.flatten(F.transform(tokens, of))


def score_patterns(edges: DataFrame) -> DataFrame:
    """``(context, kind)`` of the patterns to trust, from rows ``(context, token, kind)``.

    ``kind`` is the seed's kind, or null for a token that no fixed pattern knows.
    """
    kinds = edges.where("kind is not null").select("context", F.col("kind").alias("as_kind")).distinct()
    edges = _stored(
        edges.distinct().join(kinds, "context")
        .select("context", "as_kind", "token", F.coalesce((F.col("kind") == F.col("as_kind")).cast("double"),
                                                          F.when(F.col("kind").isNotNull(), 0.0)).alias("seed")),
        "pattern-edges")
    known = edges.groupBy("as_kind", "token").agg(F.max("seed").alias("fixed"))
    scores = _stored(known.select("as_kind", "token", "fixed", F.coalesce("fixed", F.lit(0.0)).alias("score")),
                     "instance-scores")
    while True:
        worth = (edges.join(scores, ["as_kind", "token"]).groupBy("context", "as_kind")
                 .agg(F.avg("score").alias("worth"), F.sum(F.when(F.col("fixed") == 1, 1)).alias("seeds")))
        worth = _stored(worth, "pattern-scores")
        trusted = worth.where(F.col("seeds") >= MIN_SEEDS)
        doubt = (edges.join(trusted, ["context", "as_kind"]).groupBy("as_kind", "token")
                 .agg(F.sum(F.log(F.greatest(1 - F.col("worth"), F.lit(1e-9)))).alias("doubt")))
        new = _stored(scores.join(doubt, ["as_kind", "token"], "left").select(
            "as_kind", "token", "fixed", F.col("score").alias("before"),
            F.coalesce("fixed", 1 - F.exp("doubt"), F.lit(0.0)).alias("score")), "instance-scores")
        change = new.agg(F.max(F.abs(F.col("score") - F.col("before")))).first()[0]
        scores = new.drop("before")
        if not change or change < 0.01:
            return (trusted.where(F.col("worth") >= MIN_SCORE)
                    .groupBy("context").agg(F.max_by("as_kind", "worth").alias("kind")))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, text_hash, base, spans)`` for every row of ``docs``.

    ``base`` and ``spans`` are arrays of ``(kind, start, end)``, sorted: what
    the fixed patterns find, and that together with what contexts find.
    ``kind`` is a position in :data:`KINDS`, ``end`` is exclusive, both places
    count code points.  ``text_hash`` tells texts with the same id apart.  A
    null text is empty; repeated rows and null ids are searched like any
    other row; other columns are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = _stored(docs.select(
        F.monotonically_increasing_id().alias("row_id"), F.col(id_col).alias("id"),
        F.xxhash64(text_col).alias("text_hash"), F.array_sort(_seeds(text)).alias("seeds"),
        _tokens(text).alias("tokens")), "personal-data")

    tokens = _stored(found.where(F.size("tokens") > 0)
                     .select("row_id", F.explode(_instances(F.col("tokens"), F.col("seeds"))).alias("t"))
                     .select("row_id", "t.*"), "personal-data-instances")
    identifier = F.col("token").contains("@") | (_n_digits(F.col("token")) >= MIN_DIGITS)
    patterns = score_patterns(tokens.select("context", "token", "kind"))
    new = (tokens.where(F.col("kind").isNull() & identifier).drop("kind").join(patterns, "context")
           .groupBy("row_id").agg(F.collect_list(F.struct("kind", "start", "end")).alias("more")))
    base = F.transform("seeds", lambda x: F.struct(*(x[c].alias(c) for c in ("kind", "start", "end"))))
    return found.withColumn("base", base).join(new, "row_id", "left").select(
        F.col("id").alias(id_col), "text_hash", "base",
        F.when(F.col("more").isNull(), F.col("base"))
        .otherwise(F.array_sort(F.concat("base", "more"))).alias("spans"))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", F.get(names, x["kind"]), x["start"].cast("string"), x["end"].cast("string"))), ",")


def masked(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind, as in ``<email>``; overlapping spans are one."""
    names = F.array(*(F.lit(f"<{k}>") for k in KINDS))
    by_start = F.array_sort(F.transform(spans, lambda x: F.struct(
        x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind"))))

    def step(state: Column, x: Column) -> Column:
        apart = x["start"] >= state["at"]
        gap = F.substring(text, state["at"] + 1, x["start"] - state["at"])
        return F.struct(F.greatest(state["at"], x["end"]).alias("at"),
                        F.when(apart, F.concat(state["out"], gap, F.get(names, x["kind"])))
                        .otherwise(state["out"]).alias("out"))

    return F.aggregate(by_start, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                       lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
