"""Weakly supervised quality filtering: rules vote or abstain, and their accuracies are estimated from the corpus.

The label model follows Dawid and Skene (1979): votes are conditionally independent given a document's latent class,
and each rule has separate accuracies on good and bad documents. Spark counts the documents per vote pattern,
and expectation-maximisation runs on those counts, so fitting uses every document and needs no labels.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrays import segment_sums
from millrace.llm.rows import text_or_empty
from millrace.llm.words import Words, blocks
from millrace.operators.materialize import checkpoint

GOOD, ABSTAIN, BAD = 1, 0, -1

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WIDTH = 3

# Fitting collects up to 3**len(rules) vote patterns to the driver.
MAX_RULES = 12

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letter_words",
    "n_plain_words",
    "n_capital_words",
    "n_short_words",
)

# Letters, optionally joined by apostrophes or hyphens, with optional brackets, quotes and one trailing punctuation mark.
_PLAIN_WORD = r"""^[("'“‘«¿¡]?[\pL\pM]+(['’-][\pL\pM]+)*[)"'”’»]?[.,;:!?]?[)"'”’»]?$"""


@dataclass(frozen=True)
class LabelingRule:
    """A pair of SQL predicates over ``METRIC_COLUMNS``. Abstains if neither matches or the text has no words."""

    name: str
    good: str
    bad: str

    def vote(self) -> Column:
        """Return the rule's vote: ``GOOD``, ``BAD`` or ``ABSTAIN``."""
        has_words = F.col("n_words") > 0
        return (
            F.when(~has_words, ABSTAIN)
            .when(F.expr(self.bad), BAD)
            .when(F.expr(self.good), GOOD)
            .otherwise(ABSTAIN)
        )


LABELING_RULES = (
    LabelingRule("length", good="n_words >= 50", bad="n_words < 20"),
    LabelingRule(
        "word_length",
        good="word_chars / n_words BETWEEN 3 AND 10",
        bad="word_chars / n_words NOT BETWEEN 2 AND 14",
    ),
    LabelingRule(
        "symbols", good="n_symbols <= 0.03 * n_words", bad="n_symbols > 0.1 * n_words"
    ),
    LabelingRule(
        "repeated_lines",
        good="n_dup_lines <= 0.1 * n_lines",
        bad="n_dup_lines > 0.5 * n_lines",
    ),
    LabelingRule(
        "repeated_phrases",
        good="n_repeat_words <= 0.2 * n_words",
        bad="n_repeat_words > 0.5 * n_words",
    ),
    LabelingRule(
        "letters",
        good="n_letter_words >= 0.9 * n_words",
        bad="n_letter_words < 0.75 * n_words",
    ),
    LabelingRule(
        "plain_words",
        good="n_plain_words >= 0.85 * n_words",
        bad="n_plain_words < 0.7 * n_words",
    ),
    LabelingRule(
        "capitals",
        good="n_capital_words <= 0.1 * n_words",
        bad="n_capital_words > 0.3 * n_words",
    ),
    LabelingRule(
        "short_words",
        good="n_short_words >= 0.15 * n_words",
        bad="n_short_words < 0.08 * n_words",
    ),
)


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the text metrics used by the labeling rules, one row per input row.

    ``word_chars`` counts the code points in words, and ``n_symbols`` the characters ``#*$%&|<>``. ``n_lines``
    counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts the words in trigrams that occur more than once in the text. The other four
    count the words that contain a letter, match ``_PLAIN_WORD``, are uppercase, or consist of one to three letters.
    """
    schema = ", ".join(f"{name} bigint" for name in ("doc_id", *METRIC_COLUMNS))
    return docs.select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    ).mapInArrow(_compute_batch_metrics, schema)


def _compute_batch_metrics(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        words = Words.of(block["text"])
        texts = block["text"].cast(pa.binary()).to_pylist()
        lines_per_doc = [list(filter(bytes.strip, text.split(b"\n"))) for text in texts]
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_words": words.counts,
                "word_chars": words.totals(pc.utf8_length(words.distinct)),
                "n_symbols": words.totals(
                    pc.count_substring_regex(words.distinct, "[#*$%&|<>]")
                ),
                "n_dup_lines": [
                    len(lines) - len(set(lines)) for lines in lines_per_doc
                ],
                "n_repeat_words": segment_sums(
                    words.repeated(words.hashes(), REPEAT_WIDTH), words.counts
                ),
                "n_lines": [len(lines) for lines in lines_per_doc],
                "n_letter_words": words.totals(
                    pc.match_substring_regex(words.distinct, r"\pL")
                ),
                "n_plain_words": words.totals(
                    pc.match_substring_regex(words.distinct, _PLAIN_WORD)
                ),
                "n_capital_words": words.totals(pc.utf8_is_upper(words.distinct)),
                "n_short_words": words.totals(
                    pc.match_substring_regex(words.distinct, r"^\pL{1,3}[.,]?$")
                ),
            }
        )


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene parameters: the prior probability of a good document and each rule's per-class accuracy."""

    rules: Sequence[LabelingRule]
    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @property
    def evidence(self) -> tuple[np.ndarray, np.ndarray]:
        """The log-likelihood ratios of each rule's good and bad votes, or zero for a rule no better than chance."""
        good_llr = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        bad_llr = np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad)
        return np.maximum(good_llr, 0), np.minimum(bad_llr, 0)

    @property
    def prior_log_odds(self) -> float:
        """The log odds that a document is good when every rule abstains."""
        return float(np.log(self.good_share / (1 - self.good_share)))

    def probability(self) -> Column:
        """Return the posterior probability that a document is good, given its metric columns."""
        log_odds = F.lit(self.prior_log_odds)
        for rule, good_llr, bad_llr in zip(self.rules, *self.evidence):
            log_odds += F.get(
                F.lit([float(bad_llr), 0.0, float(good_llr)]), rule.vote() + 1
            )
        return 1 / (1 + F.exp(-log_odds))


def fit_label_model(
    metrics: DataFrame,
    rules: Sequence[LabelingRule] = LABELING_RULES,
    iterations: int = 200,
    prior_weight: float = 4.0,
) -> LabelModel:
    """Estimate the rules' accuracies from their agreement, using expectation-maximisation.

    Each estimate is smoothed with ``prior_weight`` pseudo-counts that assume the rules are mostly correct. This
    prevents label switching and keeps an entirely clean corpus from being split into two classes.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"Give between 1 and {MAX_RULES} rules")
    patterns = sorted(
        metrics.groupBy(*[rule.vote().alias(rule.name) for rule in rules])
        .count()
        .collect()
    )
    matrix = np.array(patterns, np.int64).reshape(-1, len(rules) + 1)
    good_votes = matrix[:, :-1] == GOOD
    bad_votes = matrix[:, :-1] == BAD
    doc_counts = matrix[:, -1]

    def smooth_rate(successes, total, prior_mean: float):
        return (successes + prior_weight * prior_mean) / (total + prior_weight)

    def m_step(n_good: np.ndarray) -> LabelModel:
        n_bad = doc_counts - n_good
        votes = good_votes | bad_votes
        sensitivity = smooth_rate(n_good @ good_votes, n_good @ votes, 0.95)
        specificity = smooth_rate(n_bad @ bad_votes, n_bad @ votes, 0.5)
        return LabelModel(
            rules,
            smooth_rate(n_good.sum(), doc_counts.sum(), 0.7),
            sensitivity,
            specificity,
        )

    model = m_step(doc_counts * ~bad_votes.any(axis=1))
    for _ in range(iterations):
        good_llr, bad_llr = model.evidence
        log_odds = model.prior_log_odds + good_votes @ good_llr + bad_votes @ bad_llr
        model = m_step(doc_counts / (1 + np.exp(-log_odds)))
    return model


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[LabelingRule] = LABELING_RULES,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the columns of ``compute_text_metrics`` plus ``base_failed``, ``quality_probability`` and ``kept``.

    ``base_failed`` flags texts with fewer than 50 words (including null or empty) or over half of their words in
    repeated trigrams. Other rows are kept if their probability is at least ``min_probability``, even with some bad votes.
    Duplicate rows are scored and counted separately, and a null ``doc_id`` stays null.
    """
    metrics = checkpoint(compute_text_metrics(docs))
    model = fit_label_model(metrics, rules)
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    scored = metrics.withColumns(
        {"base_failed": base_failed, "quality_probability": model.probability()}
    )
    return scored.withColumn(
        "kept",
        ~F.col("base_failed") & (F.col("quality_probability") >= min_probability),
    )
