"""Licence detection by matching sequences of known sentences, using only built-in expressions and no shuffle.

Text is split into sentences, and each is normalised and encoded as its catalog id, or ``?`` if unknown.
Rules then consume runs of ids, most specific rule first, so a three-clause licence is not also reported
as the two-clause one. A licence that is only mentioned in an unrelated sentence does not match.
A line break may wrap a sentence or terminate one that has no full stop. Sentences can be any length,
and one that names several licences, such as an SPDX expression, matches all of them.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    exists,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

from shelfindex.columns import with_columns_evaluated_once
from shelfindex.llm.license_catalog import CATEGORIES, STANDARD_CATALOG, LicenseCatalog

MAX_GAP = 2

_UNKNOWN = "?"
# Terminal punctuation before whitespace (except in abbreviations), a colon at the end of a line, or a blank line.
_SENTENCE_END_PATTERN = (
    r"[.!?](?<!\b[vV]\.)(?<!\b(?:Inc|Ltd)\.)[\"')]?(?:\s|\z)|:\r?\n|\n\r?\n"
)


def scan_licenses(
    documents: DataFrame,
    catalog: LicenseCatalog = STANDARD_CATALOG,
    max_gap: int = MAX_GAP,
) -> DataFrame:
    """Return each row's ``doc_id``, distinct ``licenses``, ``category`` and ``sentence_ids``, arrays in text order.

    The category is the most restrictive among the detected licences. Up to ``max_gap`` unknown sentences are
    allowed between two sentences of a rule. Null or empty text, or text with no licence, yields empty arrays
    and a null category. Each row is scanned in full and independently, including duplicates and rows with null ids.
    """
    df = documents.select("doc_id", coalesce("text", lit("")).alias("text"))
    df = with_columns_evaluated_once(
        df, sequence=_encode_sentence_ids(col("text"), catalog)
    ).drop("text")
    df = with_columns_evaluated_once(
        df, rule_numbers=_match_rules(col("sequence"), catalog, max_gap)
    )

    def lookup_by_rule(values: list) -> Column:
        return transform("rule_numbers", lambda index: get(lit(values), index))

    max_category_index = array_max(
        lookup_by_rule([CATEGORIES.index(rule.category) for rule in catalog.rules])
    )
    return df.select(
        "doc_id",
        array_distinct(lookup_by_rule([rule.license for rule in catalog.rules])).alias(
            "licenses"
        ),
        get(lit(list(CATEGORIES)), max_category_index).alias("category"),
        regexp_extract_all("sequence", lit("<([^>]+)>")).alias("sentence_ids"),
    )


def _encode_sentence_ids(text: Column, catalog: LicenseCatalog) -> Column:
    """The text's sentences as a string such as ``??<mit-grant><mit-condition>?``; empty if it has no cue at all."""
    patterns = {
        name: _build_sentence_regex(sentence)
        for name, sentence in catalog.sentences.items()
    }
    name_regex = rf"\b{_regex_alternation(catalog.names.values())}\b"
    name_list_regex = f"(?:the |an? )?{name_regex}(?: (?:and or|and|or)(?: under)?(?: the| an?)? {name_regex})*+"
    template_regex = _regex_alternation(catalog.frames).replace(
        "<names>", name_list_regex
    )
    sentence_regex = lit(
        _allow_line_wraps(
            f"(?m)^(?:{_regex_alternation(patterns.values())}$|{template_regex})"
        )
    )

    def has_cue_keyword(column: Column) -> Column:
        return exists(
            array(lower(column)),
            lambda lowered: reduce(or_, map(lowered.contains, catalog.cues)),
        )

    def find_first_id(column: Column, candidates: Mapping[str, str]) -> Column:
        anchored = (
            (name, _allow_line_wraps(rf"\A(?:{pattern})\z"))
            for name, pattern in candidates.items()
        )
        return coalesce(
            *(when(column.rlike(pattern), f"<{name}>") for name, pattern in anchored)
        )

    def encode_match(matched_text: Column) -> Column:
        names = regexp_extract_all(matched_text, lit(_allow_line_wraps(name_regex)), 0)
        name_ids = array_join(
            transform(names, lambda name: find_first_id(name, catalog.names)), ""
        )
        return coalesce(find_first_id(matched_text, patterns), name_ids)

    def encode_sentence(sentence: Column) -> Column:
        ids = array_join(
            transform(
                regexp_extract_all(_normalize_sentence(sentence), sentence_regex, 0),
                encode_match,
            ),
            "",
        )
        return when(has_cue_keyword(sentence), ids).when(sentence.rlike(r"\p{L}"), "")

    sentence_ids = transform(split(text, _SENTENCE_END_PATTERN), encode_sentence)
    encoded = transform(
        sentence_ids, lambda ids: when(ids == "", _UNKNOWN).otherwise(ids)
    )
    return when(has_cue_keyword(text), array_join(encoded, "")).otherwise("")


def _build_sentence_regex(sentence: str) -> str:
    """Build a linear-time regex that matches a sentence's fixed parts with any words between them.

    A match attempt stops at a line that repeats the sentence's prefix and never backtracks into a matched part.
    """
    prefix, *remaining_parts = sentence.split(" ... ")
    part_patterns = [
        rf" (?:(?!\n{prefix} )[\s\S])+? {part}" for part in remaining_parts
    ]
    return "".join(
        [
            prefix,
            *(f"(?>{pattern})" for pattern in part_patterns[:-1]),
            *part_patterns[-1:],
        ]
    )


def _regex_alternation(patterns: Iterable[str]) -> str:
    return f"(?:{'|'.join(patterns)})"


def _allow_line_wraps(pattern: str) -> str:
    return pattern.replace(" ", r"\s")


def _normalize_sentence(sentence: Column) -> Column:
    """Lowercase, respell "licence" as "license", strip list numbers and separate words with one space or newline."""
    words = regexp_replace(
        replace(lower(sentence), lit("licence"), lit("license")),
        r"[^\p{L}\p{N}\n]+",
        " ",
    )
    return regexp_replace(
        regexp_replace(words, r" ?\n\s*", "\n"), r"\A\s*(?:\d )?|\s\z", ""
    )


def _match_rules(sequence: Column, catalog: LicenseCatalog, max_gap: int) -> Column:
    """Return the indices of the matching rules in text order. Each match replaces its sentences with ``#index``."""
    gap_regex = f"{re.escape(_UNKNOWN)}{{0,{max_gap}}}"
    replaced = sequence
    for index, rule in enumerate(catalog.rules):
        replaced = regexp_replace(
            replaced,
            gap_regex.join(re.escape(f"<{name}>") for name in rule.sentences),
            f"#{index}",
        )
    rule_indices = regexp_extract_all(replaced, lit(r"#(\d+)")).cast("array<int>")
    return when(sequence.contains("<"), rule_indices).otherwise(array())
