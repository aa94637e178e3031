"""Plain-Python readings of the text rules, to hold the operators' results against."""

import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(text or "")


def odd_documents(spark):
    """Made-up rows with nulls, repeated rows, empty and very long texts, and columns that clash."""
    rows = [(1, "Call me at +1 (555) 010-9999 or a.b@mail.example.com!", "en", "a"),
            (1, "Call me at +1 (555) 010-9999 or a.b@mail.example.com!", "en", "a"),
            (2, None, None, None), (3, "", "en", None), (4, " \n\t ", None, "b"), (None, "one two", "de", "b"),
            (5, "word " * 30_000, "en", "a"), (6, "x" * 100_000, "en", "b"), (7, "é 😀 10.0.0.1 😀", "fr", "c"),
            (8, "1" * 50_000 + "." * 10 + "a@" * 500, "fr", "c")]
    return spark.createDataFrame([(*r, "s", 1, 2.0) for r in rows],
                                 "doc_id long, text string, lang string, source string, size string, id int, kept double")
