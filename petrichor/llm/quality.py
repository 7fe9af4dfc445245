"""Score document quality with weak supervision, combining rule votes in a label model.

Each rule votes good or bad on a document's metrics, or abstains. Expectation-maximisation then
estimates each rule's vote distribution for good and bad documents (Dawid and Skene, 1979) from
corpus-wide counts of each vote combination, without ground-truth labels. The score is the posterior
probability, so one unreliable rule cannot reject a document, as it could if all rules had to pass.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petrichor.llm.ragged import as_structs, group_sums, concat_ranges, run_starts
from petrichor.llm.texts import (
    WHITE_SPACE,
    Words,
    extend_hashes,
    split_words,
    make_text_udf,
    window_hashes,
)
from petrichor.sources.workspace import materialize

BAD, ABSTAIN, GOOD = 0, 1, 2
REPEAT_WINDOW = 8

# Fitting collects one row per vote combination to the driver, so at most 3**MAX_RULES rows.
MAX_RULES = 12


class LabelingRule(NamedTuple):
    """SQL predicates on the text metrics. The rule abstains if both are false or null."""

    name: str
    bad_if: str = "false"
    good_if: str = "false"


RULES = (
    LabelingRule("length", "n_words < 20", "n_words >= 50"),
    LabelingRule("word length", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    LabelingRule("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.01 * n_words"),
    LabelingRule(
        "plain words", "n_plain_words < 0.7 * n_words", "n_plain_words > 0.9 * n_words"
    ),
    LabelingRule(
        "letters", "n_letters < 0.8 * word_chars", "n_letters > 0.9 * word_chars"
    ),
    LabelingRule(
        "lower case", "n_capitals > 0.5 * n_letters", "n_capitals < 0.1 * n_letters"
    ),
    LabelingRule("exclamations", "n_exclamations > 0.2 * n_words"),
    LabelingRule(
        "stutter", "n_stutters > 0.2 * n_words", "n_stutters < 0.05 * n_words"
    ),
    LabelingRule("repeated passages", "n_repeat_words > 0.3 * n_words"),
    LabelingRule("repeated lines", "n_dup_lines > 0.3 * n_lines"),
    LabelingRule("variety", "n_distinct_words < 0.8 * pow(n_words, 0.85)"),
    LabelingRule(
        "sentences",
        "n_sentence_lines < 0.3 * n_lines",
        "n_sentence_lines > 0.7 * n_lines",
    ),
)

# Metrics computed by summing regex match counts over a text's words.
_WORD_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_exclamations": r"!",
    "n_capitals": r"\p{Lu}",
}
_PLAIN_WORD = r"^\pP?[\pL\pM]+(['’-][\pL\pM]+)*[.,;:?!]?[\p{Pe}\p{Pf}\"]?$"
_SENTENCE_END = r"[.?!…。][\p{Pe}\p{Pf}\"]?\s*$"
TEXT_METRICS = (
    "n_words",
    "word_chars",
    *_WORD_PATTERNS,
    "n_letters",
    "n_plain_words",
    "n_distinct_words",
    "n_stutters",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    "n_sentence_lines",
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior ``good_share`` and vote probabilities ``chances[is_good, rule, vote]``."""

    good_share: float
    chances: np.ndarray

    def accuracies(self) -> np.ndarray:
        """Return the estimated accuracy of each rule, excluding abstentions."""
        bad = (1 - self.good_share) * self.chances[0]
        good = self.good_share * self.chances[1]
        correct = bad[:, BAD] + good[:, GOOD]
        incorrect = bad[:, GOOD] + good[:, BAD]
        return correct / (correct + incorrect)

    def log_odds(self) -> tuple[float, np.ndarray]:
        """Return the prior log-odds of being good and the log-likelihood ratio per [rule, vote]."""
        prior = np.log(self.good_share / (1 - self.good_share))
        return float(prior), np.log(self.chances[1] / self.chances[0])

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its votes."""
        prior, weights = self.log_odds()
        log_ratios = (F.lit(row.tolist())[votes[i]] for i, row in enumerate(weights))
        return 1 / (1 + F.exp(-sum(log_ratios, F.lit(prior))))


def assess_quality(
    documents: DataFrame, rules: Sequence[LabelingRule] = RULES
) -> DataFrame:
    """Return one row per document with doc_id, ``TEXT_METRICS``, votes (one per rule) and p_good.

    Documents with no words get all-zero metrics and a ``p_good`` of 0, and are excluded from the fit.
    """
    votes_df = materialize(
        compute_text_metrics(documents).withColumn("votes", apply_labeling_rules(rules))
    )
    has_words = F.col("n_words") > 0
    model = fit_label_model(votes_df.where(has_words), len(rules))
    return votes_df.withColumn(
        "p_good", F.when(has_words, model.probability(F.col("votes"))).otherwise(0.0)
    )


def compute_text_metrics(documents: DataFrame) -> DataFrame:
    """Return doc_id and ``TEXT_METRICS``, splitting words on whitespace and lines on line feeds.

    ``word_chars`` counts the code points in words, ``n_stutters`` the words equal to the previous
    word, ``n_repeat_words`` the words in any ``REPEAT_WINDOW``-gram that occurs more than once in
    the text, and ``n_dup_lines`` the lines that duplicate an earlier line. Blank lines are
    ignored.
    """
    metrics_udf = make_text_udf(
        _compute_metrics_batch, ", ".join(f"{name} bigint" for name in TEXT_METRICS)
    )
    return documents.select("doc_id", metrics_udf("text").alias("own")).select(
        "doc_id", "own.*"
    )


def apply_labeling_rules(rules: Sequence[LabelingRule]) -> Column:
    """Return an array column with one vote per rule. ``bad_if`` takes priority over ``good_if``."""
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"The label model takes 1 to {MAX_RULES} rules")
    votes = (
        F.when(F.expr(rule.bad_if), BAD)
        .when(F.expr(rule.good_if), GOOD)
        .otherwise(ABSTAIN)
        for rule in rules
    )
    return F.array(*votes)


def fit_label_model(
    votes_df: DataFrame,
    n_rules: int,
    max_iterations: int = 200,
    tolerance: float = 1e-8,
) -> LabelModel:
    """Fit the label model to the ``votes`` column with expectation-maximisation.

    Rows with no bad vote are initialised as good, which determines which latent class is good.
    """
    vote_counts = votes_df.groupBy("votes").count().toArrow()
    votes = pc.list_flatten(vote_counts["votes"]).to_numpy().reshape(-1, n_rules)
    order = np.lexsort(votes.T)
    votes, counts = votes[order], vote_counts["count"].to_numpy()[order]
    p_good = (votes != BAD).all(axis=1).astype(float)
    # Smooth towards mostly correct votes to stabilise small corpora and rules that always abstain.
    pseudocounts = np.array([[[2.0, 2.0, 0.5]], [[0.5, 2.0, 2.0]]])
    for _ in range(max_iterations):
        class_masses = counts * np.stack([1 - p_good, p_good])
        smoothed_counts = pseudocounts + [
            [np.bincount(rule_votes, mass, 3) for rule_votes in votes.T]
            for mass in class_masses
        ]
        good_share = (class_masses[1].sum() + 1) / (counts.sum() + 2)
        model = LabelModel(
            good_share, smoothed_counts / smoothed_counts.sum(axis=2, keepdims=True)
        )
        prior, weights = model.log_odds()
        log_odds = prior + weights[np.arange(n_rules), votes].sum(axis=1)
        previous_p_good = p_good
        p_good = 1 / (1 + np.exp(-log_odds))
        if np.abs(p_good - previous_p_good).max(initial=0) < tolerance:
            break
    return model


def _compute_metrics_batch(texts: pa.Array) -> pa.Array:
    words, lines = (
        split_words(texts, sep, lower=False) for sep in (WHITE_SPACE, b"\n")
    )
    word_vocab, line_vocab = (
        tokens.vocabulary.cast(pa.string()) for tokens in (words, lines)
    )

    def sum_per_text(
        tokens: Words, vocab_values: pa.Array, mask: np.ndarray | bool = True
    ):
        token_values = vocab_values.to_numpy(zero_copy_only=False)[tokens.ids]
        return group_sums(token_values * mask, tokens.bounds)

    letters = pc.replace_substring_regex(word_vocab, r"[^\pL\pM]+", "")
    has_word = pc.match_substring_regex(line_vocab, r"[^ \t-\r]")
    metrics = {
        name: sum_per_text(words, pc.count_substring_regex(word_vocab, pattern))
        for name, pattern in _WORD_PATTERNS.items()
    }
    metrics.update(
        n_words=words.counts(),
        word_chars=sum_per_text(words, pc.utf8_length(word_vocab)),
        n_letters=sum_per_text(words, pc.utf8_length(letters)),
        n_plain_words=sum_per_text(
            words, pc.match_substring_regex(word_vocab, _PLAIN_WORD)
        ),
        n_distinct_words=group_sums(
            ~pd.Index(_text_scoped_ids(words)).duplicated(), words.bounds
        ),
        n_stutters=group_sums(~run_starts(_text_scoped_ids(words)), words.bounds),
        n_repeat_words=group_sums(_in_repeated_window(words), words.bounds),
        n_lines=sum_per_text(lines, has_word),
        n_dup_lines=sum_per_text(
            lines, has_word, pd.Index(_text_scoped_ids(lines)).duplicated()
        ),
        n_sentence_lines=sum_per_text(
            lines, pc.match_substring_regex(line_vocab, _SENTENCE_END)
        ),
    )
    return as_structs(**{name: metrics[name] for name in TEXT_METRICS})


def _text_scoped_ids(tokens: Words) -> np.ndarray:
    """Return ids that are equal only for identical tokens within the same text."""
    return tokens.owners() * len(tokens.vocabulary) + tokens.ids


def _in_repeated_window(words: Words) -> np.ndarray:
    starts = np.flatnonzero(words.remaining() >= REPEAT_WINDOW)
    ngram_hashes = window_hashes(words.hashes(), REPEAT_WINDOW)
    text_scoped_hashes = extend_hashes(ngram_hashes, words.owners().astype(np.uint64))[
        starts
    ]
    repeated_starts = starts[pd.Index(text_scoped_hashes).duplicated(keep=False)]
    is_repeated = np.zeros(len(words.ids), bool)
    is_repeated[
        concat_ranges(repeated_starts, np.full(len(repeated_starts), REPEAT_WINDOW))
    ] = True
    return is_repeated
