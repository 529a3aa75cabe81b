"""Street-address parsing and standardisation as column expressions.

A post is split into house number, street name and type, unit type and
number, and the rest. The parse is a small state machine over the tokens. It
runs on Arrow batches, as Spark interprets higher-order functions token by
token, which takes many times as long.

Standardisation gives spelling variants one form in three chained steps:
ordinal suffixes ('23 Street' -> '23rd Street'), compass words before a
number ('West 23rd' -> 'W 23rd') and long street types ('Street' -> 'St').
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Street types: long form and standard short form (both forms are recognised).
STREET_TYPES = {
    "avenue": "ave",
    "boulevard": "blvd",
    "center": "ctr",
    "circle": "cir",
    "court": "ct",
    "cove": "cv",
    "drive": "dr",
    "expressway": "expy",
    "heights": "hts",
    "highway": "hwy",
    "junction": "jct",
    "lane": "ln",
    "loop": "lp",
    "parkway": "pkwy",
    "place": "pl",
    "road": "rd",
    "square": "sq",
    "street": "st",
}

# Number words a house number may be written as, with their digits.
NUMBER_WORDS = {
    "zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5",
    "six": "6", "seven": "7", "eight": "8", "nine": "9", "ten": "10", "eleven": "11",
    "twelve": "12", "thirteen": "13", "fourteen": "14", "fifteen": "15", "sixteen": "16",
    "seventeen": "17", "eighteen": "18", "nineteen": "19", "twenty": "20", "thirty": "30",
    "forty": "40", "fifty": "50", "sixty": "60", "seventy": "70", "eighty": "80", "ninety": "90",
}

# Words that introduce a unit number.
SUITE_TYPES = ["suite", "ste", "apt", "apartment", "room", "rm"]

# Compass words and their abbreviations.
DIRECTIONS = {"east": "E", "west": "W", "north": "N", "south": "S"}

ADDRESS_FIELDS = ["house", "street_name", "street_type", "street_full", "suite_type", "suite_num", "other"]
ADDRESS = ", ".join(f"{name} string" for name in ADDRESS_FIELDS)

_ALL_TYPES = list(STREET_TYPES) + list(STREET_TYPES.values())
_TYPE_WORDS = frozenset(_ALL_TYPES)
_SUITE_WORDS = frozenset(SUITE_TYPES)
# A word, as ``split_words`` finds them.
_TOKEN = re.compile(r"[^ \t\n\x0B\f\r]+")
_ORDINAL_TOKEN = re.compile(r"[0-9]+(st|nd|rd|th)$", re.IGNORECASE | re.ASCII)
_TYPE_ALTERNATION = "|".join(_ALL_TYPES)
# A number, whitespace, a street type and an optional period at the very end.
ORDINAL_PATTERN = rf"(?i)(\d+)\s+({_TYPE_ALTERNATION})\.?$"


def _lit_map(mapping: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])


def split_words(c: Column) -> Column:
    """Split at runs of whitespace, ignoring leading and trailing whitespace."""
    return F.filter(F.split(c, r"\s+"), lambda w: w != "")


def bind(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    A step that reads its input several times would otherwise repeat the
    whole input expression once per read when Spark inlines the step into
    the next projection.
    """
    return F.get(F.transform(F.array(value), body), 0)


def words_of(text: str) -> list[str]:
    """``split_words`` for one text."""
    return _TOKEN.findall(text)


def address_parts(text: str, skip_house: bool = False) -> tuple[str | None, ...]:
    """The seven parts of one address, in the order of ``ADDRESS_FIELDS``; see ``parse_address``."""
    house = street_type = suite_type = suite_num = None
    street: list[str] = []
    other: list[str] = []
    mode = "street"
    for i, token in enumerate(words_of(text)):
        if i == 0 and not skip_house:
            house = NUMBER_WORDS.get(token.lower())
            if house is None and "0" <= token[0] <= "9" and not _ORDINAL_TOKEN.match(token):
                house = token
            if house is not None:
                continue
        elif i == 1 and house is not None and token == "1/2":
            house += " 1/2"
            continue
        word = token.rstrip(".,")
        lowered = word.lower()
        if street and lowered in _TYPE_WORDS:
            street_type, mode = word, "other"
        elif lowered in _SUITE_WORDS:
            suite_type, mode = word, "suite"
        elif mode == "street":
            street.append(word)
        elif mode == "suite":
            suite_num, mode = word, "other"
        else:
            other.append(word)
    street_name = " ".join(street) or None
    street_full = " ".join(x for x in (street_name, street_type) if x) or None
    return house, street_name, street_type, street_full, suite_type, suite_num or None, " ".join(other) or None


def parse_address(c: Column, skip_house: bool = False) -> Column:
    """Parse an address (or a whole post) into a struct of seven strings.

    Fields: house, street_name, street_type, street_full, suite_type,
    suite_num, other. Empty parts are null; no tokens gives seven nulls.
    Matching ignores case, output keeps it. ``street_name`` is everything
    before the first street type, so a post's street phrase ends at it.

    Unless ``skip_house`` is set, the first token may be a house number: a
    number word becomes its digits, a token starting with a digit is kept as
    written (an ordinal such as '19th' is not a house), and a following '1/2'
    is appended. Every other token loses trailing '.' and ',' and takes the
    first fitting rule: a street type after at least one name word (mode
    'other'); a unit word (mode 'suite'); else it joins the street name
    (mode 'street'), becomes the unit number (mode 'suite') or joins the rest.
    """

    @F.arrow_udf(ADDRESS)
    def parse(texts: pa.Array) -> pa.Array:
        rows = [address_parts(t or "", skip_house) for t in texts.to_pylist()]
        parts = zip(*rows) if rows else [[] for _ in ADDRESS_FIELDS]
        return pa.StructArray.from_arrays([pa.array(p, pa.string()) for p in parts], names=ADDRESS_FIELDS)

    # A filter on a part would otherwise be moved below the parse and repeat it.
    return parse.asNondeterministic()(c)


def _ordinal_suffix(num: Column) -> Column:
    last2 = F.substring(num, -2, 2)
    last1 = F.substring(num, -1, 1)
    return (
        F.when(last2.isin("11", "12", "13"), "th")
        .when(last1 == "1", "st")
        .when(last1 == "2", "nd")
        .when(last1 == "3", "rd")
        .otherwise("th")
    )


def add_ordinal(c: Column) -> Column:
    """'West 23 Street' -> 'West 23rd Street'.

    Applies only when the phrase ends in a number, whitespace, a street type
    and an optional period (which is dropped). 11, 12 and 13 take 'th'.
    """

    def rewrite(s: Column) -> Column:
        whole = F.regexp_extract(s, ORDINAL_PATTERN, 0)
        num = F.regexp_extract(s, ORDINAL_PATTERN, 1)
        typ = F.regexp_extract(s, ORDINAL_PATTERN, 2)
        prefix = F.substring(s, 1, F.length(s) - F.length(whole))
        rewritten = F.concat(prefix, num, _ordinal_suffix(num), F.lit(" "), typ)
        return F.when(whole == "", s).otherwise(rewritten)

    return bind(F.trim(c), rewrite)


def abbreviate_directions(c: Column) -> Column:
    """'West 23rd Street' -> 'W 23rd Street': compass words before a number."""
    directions = _lit_map(DIRECTIONS)

    def rewrite(s: Column) -> Column:
        def on_words(words: Column) -> Column:
            following = F.concat(F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), F.array(F.lit("")))
            out = F.zip_with(
                words,
                following,
                lambda w, nxt: F.when(
                    nxt.rlike(r"^\d"), F.coalesce(F.try_element_at(directions, F.lower(w)), w)
                ).otherwise(w),
            )
            return F.when(F.size(words) == 0, s).otherwise(F.array_join(out, " "))

        return bind(split_words(s), on_words)

    return bind(c, rewrite)


def abbreviate_street_types(c: Column, all_tokens: bool = False) -> Column:
    """'W 23rd Street' -> 'W 23rd St'.

    A long street type (any case, one trailing period ignored) becomes its
    title-case short form; short forms stay as written. By default only the
    last word is considered.
    """
    short_forms = _lit_map({k: v.title() for k, v in STREET_TYPES.items()})

    def shorten(w: Column) -> Column:
        key = F.lower(F.regexp_replace(w, r"\.$", ""))
        return F.coalesce(F.try_element_at(short_forms, key), w)

    def rewrite(s: Column) -> Column:
        def on_words(words: Column) -> Column:
            n = F.size(words)
            if all_tokens:
                out = F.transform(words, shorten)
            else:
                out = F.concat(
                    F.slice(words, 1, F.greatest(n - 1, F.lit(0))), F.array(shorten(F.element_at(words, -1)))
                )
            return F.when(n == 0, s).otherwise(F.array_join(out, " "))

        return bind(split_words(s), on_words)

    return bind(c, rewrite)


def with_standardized(df: DataFrame, col: str, all_tokens: bool = False, prefix: str = "") -> DataFrame:
    """Add the three chained standardisation steps of column ``col``.

    Adds ``{prefix}after_ordinal``, ``{prefix}after_direction`` and
    ``{prefix}standardized``. Each step reads the previous column, so the
    plan holds every expression once.
    """
    return (
        df.withColumn(f"{prefix}after_ordinal", add_ordinal(F.col(col)))
        .withColumn(f"{prefix}after_direction", abbreviate_directions(F.col(f"{prefix}after_ordinal")))
        .withColumn(
            f"{prefix}standardized",
            abbreviate_street_types(F.col(f"{prefix}after_direction"), all_tokens=all_tokens),
        )
    )


def with_address(df: DataFrame, col: str, skip_house: bool = False, out: str = "address") -> DataFrame:
    """Add the parsed address struct of column ``col`` as ``out``."""
    return df.withColumn(out, parse_address(F.col(col), skip_house=skip_house))
