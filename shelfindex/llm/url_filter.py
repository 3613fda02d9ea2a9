"""Allowing or blocking URLs: by rules where one fits, else by gradient-boosted trees on the URL's spelling.

The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lower-cased, and the path
from there to the next ``?`` or ``#``. A null URL, or one without ``://``, has an empty host and path and is
judged by the trees. Every row is judged on its own, even if repeated. Trees trained without any labelled
URL allow everything. Training and judging use built-in expressions only.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    count_if,
    floor,
    least,
    lit,
    log2,
    lower,
    regexp_count,
    regexp_extract,
    replace,
    split,
    struct,
    transform,
    translate,
    try_divide,
    when,
)

from shelfindex.columns import with_columns_evaluated_once
from shelfindex.llm.boosting import N_BINS, BoostedTrees, BoostingParams
from shelfindex.llm.partitioning import join_lookup_table
from shelfindex.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# The last label of the host, and the extension of the path's last segment.
_SUFFIXES = {
    "host_suffix": ("host", r"(?:^|\.)([^.:]++)\.?(?::[0-9]*)?\z"),
    "path_suffix": ("path", r"\.([^./]++)\z"),
}
# A suffix's block rate starts from this many URLs of even odds, so that a rare one does not give away its own labels.
_PRIOR_URLS = 20


@dataclass(frozen=True)
class UrlRule:
    """Fits a lower-case host and all its subdomains, if the URL's path starts with the rule's."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def label_by_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """The ``url`` of every row that a rule fits, and whether it is ``blocked``."""
    blocked = (_best_matching_rule(rules)["verdict"] == BLOCK).alias("blocked")
    return _parse_urls(pages.select("url")).select("url", blocked).dropna()


@dataclass(frozen=True)
class UrlFilter:
    """The trees, and per kind of suffix how many labelled URLs had each one and how many of them were blocked."""

    trees: BoostedTrees
    suffixes: DataFrame

    @classmethod
    def fit(
        cls, labelled: DataFrame, how: BoostingParams = BoostingParams()
    ) -> UrlFilter:
        """Learn from all rows of ``url`` and the boolean ``blocked``; rows without a label are ignored."""
        urls = _parse_urls(labelled.select("url", "blocked").dropna(subset="blocked"))
        suffixes = urls.unpivot("blocked", list(_SUFFIXES), "kind", "suffix").groupBy(
            "kind", "suffix"
        )
        suffixes = materialize(
            suffixes.agg(
                F.count("*").alias("n_urls"), count_if("blocked").alias("n_blocked")
            )
        )
        return cls(
            BoostedTrees.fit(
                _with_features(urls, suffixes),
                list(_lexical_features()),
                "blocked",
                how,
            ),
            suffixes,
        )

    def judge(
        self, pages: DataFrame, rules: Sequence[UrlRule] = (), threshold: float = 0.5
    ) -> DataFrame:
        """All rows with ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability``, replacing such columns.

        The longest fitting rule decides; of equally long ones that with the longer host, then one that
        blocks. Without a rule, a probability above the threshold blocks.
        """
        urls = _with_features(
            _parse_urls(pages.select(struct("*").alias("page"), "url")), self.suffixes
        )
        urls = urls.withColumns(
            {
                "rule": _best_matching_rule(rules),
                "block_probability": self.trees.probability(),
            }
        )
        predicted = when(col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
        page = (
            col("page")
            .withField("host", col("host"))
            .withField("path", col("path"))
            .withField("rule", col("rule.name"))
            .withField("verdict", coalesce("rule.verdict", predicted))
            .withField("block_probability", col("block_probability"))
        )
        return urls.select(page.alias("page")).select("page.*")


def _parse_urls(rows: DataFrame) -> DataFrame:
    rows = rows.withColumn("url", coalesce("url", lit("")))
    host = translate(
        regexp_extract("url", "://([^/?#]*)", 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    rows = with_columns_evaluated_once(
        rows, host=host, path=regexp_extract("url", "://[^/?#]*([^?#]*)", 1)
    )
    suffixes = {
        name: lower(regexp_extract(part, pattern, 1))
        for name, (part, pattern) in _SUFFIXES.items()
    }
    return rows.withColumns(suffixes)


def _best_matching_rule(rules: Sequence[UrlRule]) -> Column:
    ranked = sorted(
        rules,
        key=lambda rule: (len(rule.name), len(rule.host), rule.verdict == BLOCK),
        reverse=True,
    )
    winner = when(lit(False), lit(None).cast("struct<name: string, verdict: string>"))
    for rule in ranked:
        outcome = struct(
            lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")
        )
        winner = winner.when(rule.fits(col("host"), col("path")), outcome)
    return winner


def _with_features(urls: DataFrame, suffixes: DataFrame) -> DataFrame:
    for name in _SUFFIXES:
        counts = struct("n_urls", "n_blocked").alias(f"{name}_counts")
        of_kind = suffixes.filter(col("kind") == name).select(
            col("suffix").alias(name), counts
        )
        urls = join_lookup_table(urls, of_kind, name, salt_by="url", how="left")
    return with_columns_evaluated_once(urls, **_lexical_features())


def _lexical_features() -> dict[str, Column]:
    """The lexical features, each scaled onto the trees' bins. The scales are fixed, whatever the data."""
    url, length = col("url"), F.length("url")
    parameters = regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    scaled = {
        "length": 5 * log2(length + 1),
        "host_length": 8 * log2(F.length("host") + 1),
        "host_depth": regexp_count("host", lit("[^.]+")),
        "path_depth": regexp_count("path", lit("[^/]+")),
        "digit_ratio": 40
        * try_divide(length - F.length(translate(url, string.digits, "")), length),
        "entropy": 8 * _entropy(url),
        "n_parameters": regexp_count(parameters, lit("[^&]+")),
        "n_parameter_values": regexp_count(parameters, lit("=[^&]+")),
    }
    for name in _SUFFIXES:
        n_urls, n_blocked = (
            coalesce(f"{name}_counts.{count}", lit(0))
            for count in ("n_urls", "n_blocked")
        )
        scaled[f"{name}_block_rate"] = (
            20 * (n_blocked + _PRIOR_URLS / 2) / (n_urls + _PRIOR_URLS) + 0.5
        )
        scaled[f"{name}_frequency"] = log2(n_urls + 1)
    return {
        name: least(floor(coalesce(value, lit(0))), lit(N_BINS - 1)).cast("int")
        for name, value in scaled.items()
    }


def _entropy(text: Column) -> Column:
    """The Shannon entropy of a text's characters in bits; null for an empty text."""
    characters = array_distinct(split(text, ""))
    length = F.length(text)
    shares = transform(
        characters,
        lambda character: 1 - try_divide(F.length(replace(text, character)), length),
    )
    return aggregate(
        shares, lit(0.0), lambda entropy, share: entropy - share * log2(share)
    )
