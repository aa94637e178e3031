"""Text normalisation and analysis as Spark column expressions.

Everything here compiles to built-in expressions (regular expressions and
higher-order array functions), so it runs inside the JVM next to the scan
instead of shipping text to Python workers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlens.functions.stopwords import base_stop_words

# White space as Python's ``\s`` knows it: ASCII tab to carriage return,
# the information separators, next-line, and every Unicode space separator
# (no-break space included).  Java's ``\s`` alone covers only ASCII.
WHITESPACE = r"\t-\r\x1c-\x1f\x85\p{Z}"

# Normalisation steps, applied in this order.
URL_PATTERN = rf"(?:http|www)[^{WHITESPACE}]+"      # link and its tail
MENTION_PATTERN = r"@[\p{L}\p{N}_]+"                 # @handle
HASHTAG_PATTERN = r"#[\p{L}\p{N}_]+"                 # #tag
SYMBOL_PATTERN = rf"[^a-zA-Z0-9{WHITESPACE}]"        # anything else
SPACE_RUN_PATTERN = rf"[{WHITESPACE}]+"


def clean_text(c: Column) -> Column:
    """Strip links, mentions, hashtags and symbols; collapse space; lowercase.

    Links are matched case-sensitively and anywhere, also inside a word,
    and lowercasing comes last, so ``HTTP://X.CO`` survives as ``httpxco``.
    NULL stays NULL; the result may be the empty string.
    """
    c = F.regexp_replace(c, URL_PATTERN, "")
    c = F.regexp_replace(c, MENTION_PATTERN, "")
    c = F.regexp_replace(c, HASHTAG_PATTERN, "")
    c = F.regexp_replace(c, SYMBOL_PATTERN, "")
    c = F.regexp_replace(c, SPACE_RUN_PATTERN, " ")
    return F.lower(F.trim(c))


def contains_link(c: Column) -> Column:
    """True when the text still holds something the link pattern matches."""
    return c.rlike(URL_PATTERN)


def is_blank(c: Column) -> Column:
    """NULL, empty, or white space only (Unicode spaces included)."""
    return c.isNull() | F.regexp_replace(c, SPACE_RUN_PATTERN, "").__eq__("")


def _sql_list(words) -> str:
    return ", ".join("'" + w.replace("'", "''") + "'" for w in words)


def _porter_step1_sql(tokens: str) -> str:
    """Step 1 (1a, 1b, 1c) of Porter's 1980 stemmer over an array of words.

    Each word first gets its consonant/vowel pattern (``y`` is a vowel after
    a consonant).  Every rewrite below only cuts letters off the end, or
    appends an ``e`` after which no later rule applies, so the pattern of
    the original word stays valid as a prefix pattern for the stem.
    ``m`` (Porter's measure) is the number of vowel-run/consonant-run pairs.
    No rule applies to a word without one of the endings ``s``, ``ed``, ``ing``
    and ``y``, so most words skip them all.
    """
    words, tokens = tokens, "array(word)"
    # the pattern of a word without a y needs no look at the letter before
    pattern = ("CASE WHEN NOT (t RLIKE '(ed|ing|y)s*$') THEN '' "
               "WHEN instr(t, 'y') = 0 THEN regexp_replace(translate(t, 'aeiouv', 'vvvvvc'), '[^v]', 'c') "
               "ELSE aggregate(split(t, ''), '', (acc, ch) -> concat(acc, CASE "
               "WHEN ch IN ('a','e','i','o','u') THEN 'v' "
               "WHEN ch = 'y' AND right(acc, 1) = 'c' THEN 'v' ELSE 'c' END)) END")
    with_pattern = f"transform({tokens}, t -> named_struct('w', t, 'p', {pattern}))"
    step1a = (
        "transform({x}, s -> named_struct('w', CASE "
        "WHEN endswith(s.w, 'sses') OR endswith(s.w, 'ies') "
        "THEN substr(s.w, 1, length(s.w) - 2) "
        "WHEN endswith(s.w, 'ss') THEN s.w "
        "WHEN endswith(s.w, 's') THEN substr(s.w, 1, length(s.w) - 1) "
        "ELSE s.w END, 'p', s.p))").format(x=with_pattern)
    step1b = (
        "transform({x}, s -> CASE "
        "WHEN endswith(s.w, 'eed') THEN named_struct('w', CASE "
        "  WHEN regexp_count(substr(s.p, 1, length(s.w) - 3), 'v+c+') > 0 "
        "  THEN substr(s.w, 1, length(s.w) - 1) ELSE s.w END, 'p', s.p, 'f', false) "
        "WHEN endswith(s.w, 'ed') AND instr(substr(s.p, 1, length(s.w) - 2), 'v') > 0 "
        "THEN named_struct('w', substr(s.w, 1, length(s.w) - 2), 'p', s.p, 'f', true) "
        "WHEN endswith(s.w, 'ing') AND instr(substr(s.p, 1, length(s.w) - 3), 'v') > 0 "
        "THEN named_struct('w', substr(s.w, 1, length(s.w) - 3), 'p', s.p, 'f', true) "
        "ELSE named_struct('w', s.w, 'p', s.p, 'f', false) END)").format(x=step1a)
    step1b_fix = (
        "transform({x}, s -> named_struct('w', CASE "
        "WHEN NOT s.f THEN s.w "
        "WHEN endswith(s.w, 'at') OR endswith(s.w, 'bl') OR endswith(s.w, 'iz') "
        "THEN concat(s.w, 'e') "
        "WHEN length(s.w) >= 2 AND substr(s.w, -1, 1) = substr(s.w, -2, 1) "
        "  AND substr(s.p, length(s.w) - 1, 2) = 'cc' "
        "  AND substr(s.w, -1, 1) NOT IN ('l', 's', 'z') "
        "THEN substr(s.w, 1, length(s.w) - 1) "
        "WHEN length(s.w) >= 3 AND regexp_count(substr(s.p, 1, length(s.w)), 'v+c+') = 1 "
        "  AND substr(s.p, length(s.w) - 2, 3) = 'cvc' "
        "  AND substr(s.w, -1, 1) NOT IN ('w', 'x', 'y') "
        "THEN concat(s.w, 'e') "
        "ELSE s.w END, 'p', s.p))").format(x=step1b)
    step1c = (
        "transform({x}, s -> CASE "
        "WHEN endswith(s.w, 'y') AND instr(substr(s.p, 1, length(s.w) - 1), 'v') > 0 "
        "THEN concat(substr(s.w, 1, length(s.w) - 1), 'i') ELSE s.w END)"
    ).format(x=step1b_fix)
    return (f"transform({words}, word -> CASE WHEN endswith(word, 's') OR endswith(word, 'ed') "
            f"OR endswith(word, 'ing') OR endswith(word, 'y') THEN element_at({step1c}, 1) ELSE word END)")


def word_tokens_sql(text_sql: str) -> str:
    """SQL: lower-cased maximal runs of ASCII letters and digits."""
    return f"regexp_extract_all(lower({text_sql}), '[a-z0-9]+', 0)"


def analyzed_terms_sql(text_sql: str) -> str:
    """SQL: the search analyser, shared by documents and queries.

    Lowercase, split into runs of ASCII letters and digits, drop the base
    stop words, stem by Porter step 1.  Accented letters split words.
    """
    stop = _sql_list(base_stop_words())
    kept = f"filter({word_tokens_sql(text_sql)}, t -> NOT (t IN ({stop})))"
    return _porter_step1_sql(kept)


def analyzed_terms(column_name: str) -> Column:
    """Search terms of a text column, as an array in text order."""
    return F.expr(analyzed_terms_sql(f"`{column_name}`"))


def stem_words(column_name: str) -> Column:
    """Porter step 1 applied to an array column of lower-case words."""
    return F.expr(_porter_step1_sql(f"`{column_name}`"))
