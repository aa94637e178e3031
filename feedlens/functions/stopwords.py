"""Stop-word lists shared by term statistics and full-text search."""

from __future__ import annotations

# Spark ML's default English stop words
# (StopWordsRemover.loadDefaultStopWords("english")), 181 words, in its order.
SPARK_ENGLISH_STOP_WORDS = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your",
    "yours", "yourself", "yourselves", "he", "him", "his", "himself", "she",
    "her", "hers", "herself", "it", "its", "itself", "they", "them", "their",
    "theirs", "themselves", "what", "which", "who", "whom", "this", "that",
    "these", "those", "am", "is", "are", "was", "were", "be", "been", "being",
    "have", "has", "had", "having", "do", "does", "did", "doing", "a", "an",
    "the", "and", "but", "if", "or", "because", "as", "until", "while", "of",
    "at", "by", "for", "with", "about", "against", "between", "into",
    "through", "during", "before", "after", "above", "below", "to", "from",
    "up", "down", "in", "out", "on", "off", "over", "under", "again",
    "further", "then", "once", "here", "there", "when", "where", "why", "how",
    "all", "any", "both", "each", "few", "more", "most", "other", "some",
    "such", "no", "nor", "not", "only", "own", "same", "so", "than", "too",
    "very", "s", "t", "can", "will", "just", "don", "should", "now", "i'll",
    "you'll", "he'll", "she'll", "we'll", "they'll", "i'd", "you'd", "he'd",
    "she'd", "we'd", "they'd", "i'm", "you're", "he's", "she's", "it's",
    "we're", "they're", "i've", "we've", "you've", "they've", "isn't",
    "aren't", "wasn't", "weren't", "haven't", "hasn't", "hadn't", "don't",
    "doesn't", "didn't", "won't", "wouldn't", "shan't", "shouldn't",
    "mustn't", "can't", "couldn't", "cannot", "could", "here's", "how's",
    "let's", "ought", "that's", "there's", "what's", "when's", "where's",
    "who's", "why's", "would",
)

# Words too common in airline feedback to say anything in a word cloud.
FEEDBACK_EXTRA_STOP_WORDS = (
    "flight", "flights", "airline", "usairways", "americanair",
    "southwestair", "jetblue", "united", "virginamerica", "will",
)


def base_stop_words() -> tuple[str, ...]:
    """Spark's list plus each of its words with apostrophes removed.

    Cleaned text has no apostrophes, so ``don't`` arrives as ``dont``.
    """
    words = list(SPARK_ENGLISH_STOP_WORDS)
    for w in SPARK_ENGLISH_STOP_WORDS:
        bare = w.replace("'", "")
        if bare not in words:
            words.append(bare)
    return tuple(words)


def word_cloud_stop_words() -> tuple[str, ...]:
    """The base list plus the feedback-specific extras."""
    words = list(base_stop_words())
    words += [w for w in FEEDBACK_EXTRA_STOP_WORDS if w not in words]
    return tuple(words)
