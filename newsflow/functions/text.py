"""Text column expressions: gluing paragraphs and the three tokenisers.

Three tokenisers serve three jobs and must stay separate:

* hot words split glued text on single spaces and keep case and punctuation;
* search splits each paragraph into lower-cased runs of word characters;
* scoring (TF-IDF) takes lower-cased runs of two or more word characters.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Spark ML's default English stop-word list (181 words), in the order Spark
# ships it; StopWordsRemover.loadDefaultStopWords("english") returns the same.
ENGLISH_STOP_WORDS = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your",
    "yours", "yourself", "yourselves", "he", "him", "his", "himself", "she", "her", "hers",
    "herself", "it", "its", "itself", "they", "them", "their", "theirs", "themselves", "what",
    "which", "who", "whom", "this", "that", "these", "those", "am", "is", "are",
    "was", "were", "be", "been", "being", "have", "has", "had", "having", "do",
    "does", "did", "doing", "a", "an", "the", "and", "but", "if", "or",
    "because", "as", "until", "while", "of", "at", "by", "for", "with", "about",
    "against", "between", "into", "through", "during", "before", "after", "above", "below", "to",
    "from", "up", "down", "in", "out", "on", "off", "over", "under", "again",
    "further", "then", "once", "here", "there", "when", "where", "why", "how", "all",
    "any", "both", "each", "few", "more", "most", "other", "some", "such", "no",
    "nor", "not", "only", "own", "same", "so", "than", "too", "very", "s",
    "t", "can", "will", "just", "don", "should", "now", "i'll", "you'll", "he'll",
    "she'll", "we'll", "they'll", "i'd", "you'd", "he'd", "she'd", "we'd", "they'd", "i'm",
    "you're", "he's", "she's", "it's", "we're", "they're", "i've", "we've", "you've", "they've",
    "isn't", "aren't", "wasn't", "weren't", "haven't", "hasn't", "hadn't", "don't", "doesn't", "didn't",
    "won't", "wouldn't", "shan't", "shouldn't", "mustn't", "can't", "couldn't", "cannot", "could", "here's",
    "how's", "let's", "ought", "that's", "there's", "what's", "when's", "where's", "who's", "why's",
    "would",
)

# Search terms: maximal runs of Unicode letters, digits and underscore.
SEARCH_TERM_PATTERN = r"[\p{L}\p{N}_]+"
# Scoring terms: the same runs, two characters or longer.
SCORING_TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"


def glue_paragraphs(content: Column, sep: str = "") -> Column:
    """Join an article's paragraphs with no separator (null stays null)."""
    return F.array_join(content, sep)


def split_on_spaces(text: Column) -> Column:
    """Split on the single space character only; empty tokens survive."""
    return F.split(text, " ", -1)


def is_stop_word(word: Column, stop_words=ENGLISH_STOP_WORDS) -> Column:
    return F.lower(word).isin(list(stop_words))


def search_terms(text: Column) -> Column:
    """Lower-cased runs of letters, digits and underscore."""
    return F.regexp_extract_all(F.lower(text), F.lit(SEARCH_TERM_PATTERN), 0)


def scoring_terms(text: Column) -> Column:
    """Lower-cased runs of two or more letters, digits or underscore."""
    return F.regexp_extract_all(F.lower(text), F.lit(SCORING_TERM_PATTERN), 0)
