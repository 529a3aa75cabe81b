"""Text column expressions: cleaning, tokenising and stop-word removal.

All of these are native Spark expressions (regular expressions and
higher-order functions), so they stay inside whole-stage code generation and
never ship rows to a Python worker.
"""

from __future__ import annotations

import string

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One left-to-right pass; at each position the first alternative that fits wins:
#   1. a mention: '@' and ASCII letters/digits (an underscore ends it)
#   2. one character that is not an ASCII letter, digit, space or tab
#   3. a URL: word characters, '://', then up to the next whitespace
#   4. an upper-case 'RT ' at the very start
# Letters and digits are listed one by one: Java looks listed characters up in a
# table, but tests ranges one after another, which takes ten times as long.
_PLAIN = string.digits + string.ascii_letters
CLEAN_PATTERN = rf"(@[{_PLAIN}]+)|([^{_PLAIN} \t])|(\w+://\S+)|(^RT )"

# Default English stop-word list of Spark ML's StopWordsRemover (181 words).
ENGLISH_STOP_WORDS = [
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your", "yours",
    "yourself", "yourselves", "he", "him", "his", "himself", "she", "her", "hers", "herself",
    "it", "its", "itself", "they", "them", "their", "theirs", "themselves", "what", "which",
    "who", "whom", "this", "that", "these", "those", "am", "is", "are", "was", "were", "be",
    "been", "being", "have", "has", "had", "having", "do", "does", "did", "doing", "a", "an",
    "the", "and", "but", "if", "or", "because", "as", "until", "while", "of", "at", "by",
    "for", "with", "about", "against", "between", "into", "through", "during", "before",
    "after", "above", "below", "to", "from", "up", "down", "in", "out", "on", "off", "over",
    "under", "again", "further", "then", "once", "here", "there", "when", "where", "why",
    "how", "all", "any", "both", "each", "few", "more", "most", "other", "some", "such", "no",
    "nor", "not", "only", "own", "same", "so", "than", "too", "very", "s", "t", "can", "will",
    "just", "don", "should", "now", "i'll", "you'll", "he'll", "she'll", "we'll", "they'll",
    "i'd", "you'd", "he'd", "she'd", "we'd", "they'd", "i'm", "you're", "he's", "she's",
    "it's", "we're", "they're", "i've", "we've", "you've", "they've", "isn't", "aren't",
    "wasn't", "weren't", "haven't", "hasn't", "hadn't", "don't", "doesn't", "didn't", "won't",
    "wouldn't", "shan't", "shouldn't", "mustn't", "can't", "couldn't", "cannot", "could",
    "here's", "how's", "let's", "ought", "that's", "there's", "what's", "when's", "where's",
    "who's", "why's", "would",
]


def _collapse(c: Column) -> Column:
    # After cleaning only ASCII letters, digits, spaces and tabs remain.
    return F.trim(F.regexp_replace(c, r"[ \t]+", " "))


def clean_text_spaced(c: Column) -> Column:
    """Replace mentions, URLs, a leading 'RT ' and symbols with a space.

    Used for published messages and for scoring: 'I-278' becomes 'I 278'.
    Null stays null; the result may be empty.
    """
    return _collapse(F.regexp_replace(c, CLEAN_PATTERN, " "))


def clean_text_joined(c: Column) -> Column:
    """Delete the same matches as :func:`clean_text_spaced`: 'I-278' becomes 'I278'.

    Used for the training corpus collected from the archive.
    """
    return _collapse(F.regexp_replace(c, CLEAN_PATTERN, ""))


def regex_tokens(c: Column) -> Column:
    """Lower-case, then the maximal runs of ASCII letters, digits and '_'.

    Equal to MLlib's ``RegexTokenizer(pattern="\\\\W")``; a null text gives no
    tokens.
    """
    return F.regexp_extract_all(F.lower(F.coalesce(c, F.lit(""))), F.lit(r"[a-z0-9_]+"), 0)


def whitespace_tokens(c: Column) -> Column:
    """Lower-case and split at each ASCII whitespace character.

    Leading and inner empty tokens are kept and trailing ones dropped, like
    MLlib's ``Tokenizer``; '' gives one empty token. A null text counts as ''.
    """
    def keep_leading(parts: Column) -> Column:
        # Length without the trailing run of empty strings.
        keep = F.aggregate(
            parts,
            F.struct(F.lit(0).alias("i"), F.lit(0).alias("n")),
            lambda acc, x: F.struct(
                (acc["i"] + 1).alias("i"),
                F.when(x != "", acc["i"] + 1).otherwise(acc["n"]).alias("n"),
            ),
            lambda acc: acc["n"],
        )
        only_empty = (F.size(parts) == 1) & (F.element_at(parts, 1) == "")
        return F.when(only_empty, parts).otherwise(F.slice(parts, 1, keep))

    parts = F.split(F.lower(F.coalesce(c, F.lit(""))), r"[ \t\n\x0B\f\r]", -1)
    return F.get(F.transform(F.array(parts), keep_leading), 0)


def remove_stop_words(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Drop English stop words from an array column, keeping order and repeats.

    Uses MLlib's ``StopWordsRemover`` (a hash-set lookup in the JVM).
    """
    remover = StopWordsRemover(
        inputCol=input_col, outputCol=output_col, stopWords=ENGLISH_STOP_WORDS, caseSensitive=False
    )
    return remover.transform(df)


def stop_words_remover(input_col: str, output_col: str) -> StopWordsRemover:
    return StopWordsRemover(
        inputCol=input_col, outputCol=output_col, stopWords=ENGLISH_STOP_WORDS, caseSensitive=False
    )


def keyword_tokens(c: Column) -> Column:
    """Lower-cased matches of '#?' plus word characters in the raw text.

    Keyword filters run on these before cleaning, which would strip '#'.
    """
    return F.transform(F.regexp_extract_all(c, F.lit(r"#?[A-Za-z0-9_]+"), 0), F.lower)


def term_matches(tokens: Column, term: str) -> Column:
    """Whether a query term matches some token.

    A bare term matches the word or its hashtag; a '#' term only the hashtag.
    """
    term = term.lower()
    if term.startswith("#"):
        return F.array_contains(tokens, term)
    return F.array_contains(tokens, term) | F.array_contains(tokens, "#" + term)


def all_terms_match(tokens: Column, terms: list[str]) -> Column:
    cond = F.lit(True)
    for t in terms:
        cond = cond & term_matches(tokens, t)
    return cond
