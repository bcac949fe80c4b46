"""URL filtering with manually maintained allow/block rules and a classifier as the fallback.

The classifier is a logistic regression on hashed character n-grams of the host and path, so it
generalises to unseen hosts that are spelled like blocked ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, expr, lit, regexp_extract, when

from roadtally.llm.logistic import fit_logistic
from roadtally.llm.strings import ascii_lower
from roadtally.llm.training import (
    TextClassifier,
    TrainingLimits,
    draw_sample,
    collect_examples,
)
from roadtally.llm.words import Bags, Spans
from roadtally.sources.folders import ScratchSpace

HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
NGRAM_BYTES = (4, 5, 6)
# Map all digits to "0" and word separators to "." before extracting features.
_NORMALIZATION_TABLE = bytes.maketrans(b"123456789-_/+", b"000000000....")


@dataclass(frozen=True)
class Rule:
    """Allows or blocks a lowercase host and all its subdomains, for paths starting with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add ``host`` (ASCII-lowercased) and ``path``, parsed from ``url`` after the first ``://``.

    Both are empty if ``url`` is null or has no ``://``. The query string and fragment are excluded.
    """
    host, path = (
        coalesce(regexp_extract("url", HOST_AND_PATH, group), lit(""))
        for group in (1, 2)
    )
    return pages.withColumns({"host": ascii_lower(host), "path": path})


def address_features(addresses: Sequence[bytes]) -> Bags:
    """Extract character n-grams from ``host + path``, with separate features for each part."""
    split_urls = [address.lower().partition(b"/") for address in addresses]
    hosts, paths = (
        Spans.of_texts(
            [
                b".%s." % parts[index].translate(_NORMALIZATION_TABLE)
                for parts in split_urls
            ]
        )
        for index in (0, 2)
    )
    ngram_spans = (
        component.substrings(n) for component in (hosts, paths) for n in NGRAM_BYTES
    )
    return Bags.of(
        len(addresses), *((spans.rows, spans.hashes()) for spans in ngram_spans)
    )


def fit_url_model(
    labelled_urls: DataFrame, limits: TrainingLimits = TrainingLimits()
) -> TextClassifier:
    """Train on a DataFrame of ``url`` and ``label`` (1 = block), downsampled to ``limits``.

    Rows with a null in either column are ignored, and a URL with both labels counts as blocked.
    With no blocked examples, the model allows everything.
    """
    docs = with_host_and_path(labelled_urls.filter("url IS NOT NULL")).selectExpr(
        "xxhash64(url) AS doc_id", "host || path AS text", "label"
    )
    with ScratchSpace(labelled_urls.sparkSession) as scratch:
        sample = draw_sample(docs, docs, limits, scratch)
        examples = collect_examples(sample, address_features, limits)
    return fit_logistic(examples, l1=0.1, l2=0.05)


def classify_urls(
    pages: DataFrame, model: TextClassifier, rules: Sequence[Rule] = ()
) -> DataFrame:
    """Add ``host``, ``path``, ``score``, ``predicted``, ``rule`` and ``verdict`` to every row.

    The longest matching rule sets the verdict (``allow`` or ``block``), with ``block`` winning ties.
    If no rule matches, ``rule`` is null and the model decides; a null URL is scored as an empty host
    and path. Rows are classified independently, without a shuffle. Duplicates are preserved, and
    existing columns with these names are overwritten.
    """
    scored = model.classify(with_host_and_path(pages), concat("host", "path"))
    ranked_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name)
    )
    matches = [(rule, rule.fits(col("host"), col("path"))) for rule in ranked_rules]
    null_rule = lit(None).cast("string")
    model_verdict = expr("if(predicted = 1, 'block', 'allow')")
    return scored.withColumns(
        {
            "rule": coalesce(
                *(when(cond, rule.name) for rule, cond in matches), null_rule
            ),
            "verdict": coalesce(
                *(when(cond, rule.verdict) for rule, cond in matches), model_verdict
            ),
        }
    )
