"""Licence detection by rule-based sentence matching (based on German, Manabe and Inoue, 2010).

Each text is split into sentences. Sentences with legal keywords are normalised and mapped to known sentence
identifiers, and the identifier sequence is matched against ordered rules. All processing is per row and runs in the
JVM without a shuffle.
"""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    upper,
    when,
)

from millrace.llm.corpus import select_texts
from millrace.llm.license_rules import (
    CATEGORIES,
    EQUIVALENTS,
    FURTHER_STEMS,
    LEGAL_STEMS,
    RULES,
    SENTENCES,
    Rule,
)
from millrace.operators.execution import with_columns_once

UNKNOWN = "UNKNOWN"

# Split on a full stop before whitespace (except after common abbreviations) or on a line with no letters or digits.
# A single line break is not a sentence boundary, because licence texts are usually hard-wrapped.
_SENTENCE_END = r"\.(?=\s)(?<!\b(?:v|ver|inc|ltd|co|corp)\.)|\n[^\p{L}\p{N}\n]*+\n"


def scan_licenses(
    docs: DataFrame,
    sentences: Sequence[tuple[str, str]] = SENTENCES,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Detect licences and return ``doc_id, licenses, category, sentence_ids`` for each input row.

    ``licenses`` lists the distinct licences found anywhere in the text, in order of appearance. ``category`` is that of
    the most restrictive licence, ``unrecognised`` if there are legal sentences but no rule matches, or ``none`` if there
    are no legal sentences (e.g. null or empty text). ``sentence_ids`` lists the matched sentences, with ``UNKNOWN`` for
    unrecognised legal ones. Rows are processed independently, so null ids and duplicates need no special handling.
    """
    df = with_columns_once(select_texts(docs), lowered=lower("text"))
    candidates = when(
        _is_relevant(col("lowered")),
        F.filter(split("lowered", _SENTENCE_END), _is_relevant),
    )
    matched_ids = transform(
        candidates, lambda sentence: _match_sentence_ids(sentence, sentences)
    )
    df = with_columns_once(
        df, sentence_ids=coalesce(flatten(matched_ids), array().cast("array<string>"))
    )
    df = with_columns_once(df, licenses=_match_licenses(col("sentence_ids"), rules))
    return df.select(
        "doc_id", "licenses", _license_category().alias("category"), "sentence_ids"
    )


def _is_relevant(text: Column) -> Column:
    return _has_any(text, LEGAL_STEMS + FURTHER_STEMS)


def _has_any(text: Column, stems: Sequence[str]) -> Column:
    return reduce(or_, (text.contains(stem) for stem in stems))


def _normalise_sentence(sentence: Column) -> Column:
    cleaned = _apply_replacements(
        sentence, [(r"\.(?!\d)|(?<!\d)\.", " "), (r"[^\p{L}\p{N}.©]+", " ")]
    )
    return _apply_replacements(cleaned, EQUIVALENTS)


def _match_sentence_ids(
    sentence: Column, patterns: Sequence[tuple[str, str]]
) -> Column:
    """Return the identifiers of the patterns found in a sentence. Several can match if a full stop is missing."""
    tags = (
        (f"(?<![^ ])(?:{pattern})(?![^ ])", f"<{name}>") for name, pattern in patterns
    )
    matches = regexp_extract_all(
        upper(_apply_replacements(_normalise_sentence(sentence), tags)),
        lit("<([^<>]+)>"),
        1,
    )
    has_legal_stem = _has_any(sentence, LEGAL_STEMS)
    return F.filter(
        array_append(matches, UNKNOWN),
        lambda name, i: (name != UNKNOWN) | ((i == 0) & has_legal_stem),
    )


def _match_licenses(sentence_ids: Column, rules: Sequence[Rule]) -> Column:
    sequence = concat(lit("<"), array_join(sentence_ids, "><"), lit(">"))
    tagged = _apply_replacements(
        sequence, ((rule.sentences, f"[{rule.license}]") for rule in rules)
    )
    return array_distinct(
        regexp_extract_all(replace(tagged, lit(" "), lit("-")), lit(r"\[([^\]]+)\]"), 1)
    )


def _license_category() -> Column:
    def has_license(pattern: str) -> Column:
        return exists("licenses", lambda name: name.rlike(pattern))

    fallback = when(size("sentence_ids") > 0, "unrecognised").otherwise("none")
    return coalesce(
        *(when(has_license(pattern), category) for category, pattern in CATEGORIES),
        fallback,
    )


def _apply_replacements(
    text: Column, replacements: Iterable[tuple[str, str]]
) -> Column:
    for pattern, replacement in replacements:
        text = regexp_replace(text, pattern, replacement)
    return text
