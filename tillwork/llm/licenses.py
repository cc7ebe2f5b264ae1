"""License detection by sentence matching (German, Manabe and Inoue, ASE 2010), using built-in Spark functions.

Each text is split into sentences, which are normalised and mapped to the ids of known license sentences. The sequence
of ids is then matched against ordered rules.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.llm.corpus import select_texts
from tillwork.llm.license_rules import (
    KEYWORDS,
    LEGAL_TERMS_PATTERN,
    RULES,
    SENTENCE_PATTERNS,
)

UNKNOWN_SENTENCE = "unknown"

# A sentence ends at terminal punctuation (except after an abbreviation), or at a line that is blank or has only comment
# markers. Other line breaks are not boundaries, since notices are hard-wrapped.
_SENTENCE_END_PATTERN = (
    r"[.!?](?<!\b(?:v|ver|inc|ltd|co|e\.g|i\.e)\.)\s|\n[\t\r #*/;%-]*+\n"
)
# Regex replacements, applied in order, that convert a sentence to its canonical form.
_NORMALISATION_RULES = (
    ("licenc", "licens"),
    ("©", " copyright "),
    (r"(?<=\d)\+", " or later"),
    (r"(?:\b|(?<=gpl))(?:version|ver|v)[\s.#*/]*+(?=\d)", " "),
    (r"[^\p{L}\d]+|(?<=\p{L})(?=\d)", " "),
)


def scan_licenses(
    documents: DataFrame,
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[tuple[str, Sequence[str]]] = RULES,
    keywords: Sequence[str] = KEYWORDS,
) -> DataFrame:
    """Detect the licenses declared anywhere in each document, regardless of its length, without a shuffle.

    Returns ``doc_id``, the ``sentence_ids`` in text order, all matching ``licenses`` in rule order, and a single
    ``license``: the first match, ``UNKNOWN`` if the text has legal wording but matches no rule, or ``NONE`` otherwise.
    A rule matches when its sentences appear in order with no other legal sentence between them.

    Null or empty text yields ``NONE``. Each input row produces one output row, including duplicates and null ids.
    Other columns are ignored, and empty input returns an empty result.
    """

    def has_keyword(text: Column) -> Column:
        return reduce(or_, map(text.contains, keywords))

    lower_text = F.col("lowered")
    candidates = F.transform(
        F.filter(F.split(lower_text, _SENTENCE_END_PATTERN), has_keyword),
        _normalise_sentence,
    )
    matched_ids = F.flatten(
        F.transform(
            candidates,
            lambda sentence: _match_sentence_ids(sentence, sentence_patterns),
        )
    )
    sentence_ids = F.when(has_keyword(lower_text), matched_ids).otherwise(F.array())
    fallback_license = F.when(F.size("sentence_ids") > 0, "UNKNOWN").otherwise("NONE")
    return (
        select_texts(documents)
        .select("doc_id", F.lower("text").alias("lowered"))
        .select("doc_id", sentence_ids.alias("sentence_ids"))
        .withColumn("licenses", _match_rules(F.col("sentence_ids"), rules))
        .withColumn("license", F.coalesce(F.get("licenses", 0), fallback_license))
    )


def _normalise_sentence(sentence: Column) -> Column:
    sentence = F.concat(F.lit(" "), sentence, F.lit(" "))
    for pattern, replacement in _NORMALISATION_RULES:
        sentence = F.regexp_replace(sentence, pattern, replacement)
    return sentence


def _match_sentence_ids(
    sentence: Column, sentence_patterns: Mapping[str, str]
) -> Column:
    """Return the ids of the patterns that match a sentence, ordered by match position.

    Several can match if a notice omits punctuation or offers a choice of licenses.
    """
    positions = [
        F.regexp_instr(sentence, F.lit(pattern))
        for pattern in sentence_patterns.values()
    ]
    matches = F.zip_with(
        F.array(*positions),
        F.lit(list(sentence_patterns)),
        lambda pos, name: F.struct(pos.alias("place"), name.alias("name")),
    )
    matched_ids = F.sort_array(F.filter(matches, lambda match: match["place"] > 0))[
        "name"
    ]
    fallback = F.when(
        sentence.rlike(LEGAL_TERMS_PATTERN), F.array(F.lit(UNKNOWN_SENTENCE))
    ).otherwise(F.array())
    return F.transform(
        F.array(matched_ids),
        lambda ids: F.when(F.size(ids) > 0, ids).otherwise(fallback),
    )[0]


def _match_rules(
    sentence_ids: Column, rules: Sequence[tuple[str, Sequence[str]]]
) -> Column:
    """Return the licenses whose rules match ``sentence_ids``. Matched ids are consumed before the next rule runs."""

    def make_state(remaining_ids: Column, licenses: Column) -> Column:
        return F.struct(remaining_ids.alias("rest"), licenses.alias("found"))

    def apply_rule(acc: Column, rule: Column) -> Column:
        next_state = make_state(
            F.replace(acc["rest"], rule[1], F.lit("|")),
            F.array_append(acc["found"], rule[0]),
        )
        return F.when(acc["rest"].contains(rule[1]), next_state).otherwise(acc)

    encoded_rules = F.array(
        *(F.lit([name, f"<{'><'.join(required_ids)}>"]) for name, required_ids in rules)
    )
    empty_array = F.array().cast("array<string>")
    initial_state = make_state(
        F.concat(F.lit("<"), F.array_join(sentence_ids, "><"), F.lit(">")), empty_array
    )
    matched_licenses = F.array_distinct(
        F.aggregate(encoded_rules, initial_state, apply_rule)["found"]
    )
    return F.when(F.size(sentence_ids) > 0, matched_licenses).otherwise(empty_array)
