"""Scan a corpus for licences in one pass with no shuffle, using only built-in column functions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesluice.functions.columns import bind_once
from lakesluice.llm.licences.notices import UNKNOWN
from lakesluice.llm.support.literals import (
    BUCKETED_MAP,
    build_bucketed_map,
    nested_literal,
    look_up,
)
from lakesluice.llm.support.texts import other_columns, sanitise_text

# Split paragraphs after a line that ends a sentence, or at a line with no words, such as " * ".
_PARAGRAPH_BREAK_PATTERN = r"\n(?:[^\p{L}\p{N}]*\n|(?<=[.!?]\r?\n))"


@dataclass(frozen=True)
class LicenceModel:
    """A calibrated multinomial logistic regression on binary unigram and bigram features.

    ``grams`` maps n-grams to feature indices. ``weights`` has one row per feature and one column
    per entry in ``families``. Only n-grams containing a keyword from ``telling_words`` have
    weights, so a paragraph with no keywords is classified as unknown. ``templates`` holds the
    bigram indices of each notice, grouped by family.
    """

    families: list[str]
    grams: dict[str, int]
    telling_words: list[str]
    weights: list[list[float]]
    intercepts: list[float]
    templates: list[list[list[int]]]


def extract_words(text: Column) -> Column:
    normalised = F.replace(F.lower(text), F.lit("licence"), F.lit("license"))
    return F.regexp_extract_all(normalised, F.lit(r"[\p{L}\p{N}]+"), 0)


def extract_ngrams(words: Column) -> Column:
    """Return the unigrams and bigrams of a word array."""
    next_words = F.slice(words, 2, F.size(words))
    return F.concat(
        words, F.transform(next_words, lambda word, i: F.concat_ws(" ", words[i], word))
    )


def scan_licences(
    docs: DataFrame,
    model: LicenceModel,
    min_match: float = 0.8,
    text_column: str = "text",
) -> DataFrame:
    """Scan each text in full, adding paragraph-level ``findings`` and confirmed ``licences``.

    Each paragraph not classified as unknown produces a finding with its zero-based ``paragraph``
    index, predicted ``family`` and ``probability``. Ties resolve to unknown first, then by name.
    ``template_match`` is the highest fraction of a template's bigrams found in the paragraph,
    across that family's templates. A finding is ``confirmed`` if this is at least ``min_match``.
    ``licences`` lists the distinct confirmed families, sorted.

    A null or empty text has no findings. Rows are scanned independently, so duplicate rows and null
    ids get their own results. Existing ``findings`` and ``licences`` columns are replaced, and all
    others are preserved. Empty input returns an empty DataFrame.
    """

    def scan_paragraph(paragraph: Column, paragraph_index: Column) -> Column:
        def classify_if_has_keyword(words: Column) -> Column:
            has_keyword = F.exists(words, lambda word: word.isin(model.telling_words))
            features = _extract_features(words, model)
            return F.when(
                has_keyword,
                bind_once(
                    features,
                    lambda f: _classify_paragraph(f, paragraph_index, model, min_match),
                ),
            )

        return bind_once(extract_words(paragraph), classify_if_has_keyword)

    findings = F.transform(
        F.split(sanitise_text(text_column), _PARAGRAPH_BREAK_PATTERN), scan_paragraph
    )
    scanned = docs.select(
        *other_columns(docs, ["findings", "licences"]),
        F.array_compact(findings).alias("findings")
    )
    confirmed = F.filter("findings", lambda finding: finding.confirmed)["family"]
    return scanned.withColumn("licences", F.sort_array(F.array_distinct(confirmed)))


def _extract_features(words: Column, model: LicenceModel) -> Column:
    ngram_to_index = nested_literal(build_bucketed_map(model.grams), BUCKETED_MAP)
    feature_indices = F.transform(
        extract_ngrams(words), lambda ngram: look_up(ngram_to_index, ngram)
    )
    return F.array_distinct(F.array_compact(feature_indices))


def _classify_paragraph(
    features: Column, paragraph_index: Column, model: LicenceModel, min_match: float
) -> Column:
    weights = nested_literal(model.weights, "array<array<double>>")
    logits = F.aggregate(
        features,
        nested_literal(model.intercepts, "array<double>"),
        lambda acc, feature: F.zip_with(acc, weights[feature], lambda a, b: a + b),
    )

    def build_finding(logits: Column) -> Column:
        predicted_class = (F.array_position(logits, F.array_max(logits)) - 1).cast(
            "int"
        )
        softmax_denominator = F.aggregate(
            logits,
            F.lit(0.0),
            lambda acc, logit: acc + F.exp(logit - F.array_max(logits)),
        )
        match_scores = F.transform(
            nested_literal(model.templates, "array<array<array<int>>>")[
                predicted_class
            ],
            lambda bigrams: F.size(F.array_intersect(bigrams, features))
            / F.size(bigrams),
        )
        finding = bind_once(
            F.coalesce(F.array_max(match_scores), F.lit(0.0)),
            lambda match_score: F.struct(
                paragraph_index.alias("paragraph"),
                nested_literal(model.families, "array<string>")[predicted_class].alias(
                    "family"
                ),
                (1 / softmax_denominator).alias("probability"),
                match_score.alias("template_match"),
                (match_score >= min_match).alias("confirmed"),
            ),
        )
        return F.when(predicted_class != model.families.index(UNKNOWN), finding)

    return bind_once(logits, build_finding)
