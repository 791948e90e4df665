"""Train and calibrate the paragraph classifier."""

import random
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesluice.functions.columns import bind_once
from lakesluice.llm.licences.notices import NOTICE_PHRASES, UNKNOWN, standard_templates
from lakesluice.llm.licences.scan import LicenceModel, extract_ngrams, extract_words
from lakesluice.llm.support.fitting import minimise
from lakesluice.llm.support.literals import nested_literal

# Words that occur in notices but do not indicate a licence on their own.
_STOP_WORDS = frozenset(
    "a all and any are as by can for in into is it may not of or that the this to with you".split()
)
# Boilerplate that surrounds notices, and made-up licence names for the unknown class.
_NOTICE_PREFIXES = (
    "",
    "",
    "Copyright 2021 The Authors.",
    "This work is",
    "This program",
    "The code is",
)
_NOTICE_SUFFIXES = (
    "",
    "",
    "version 3",
    "Version 2.0",
    "4.0 International License",
    "see the license file",
)
_UNKNOWN_LICENCE_NAMES = (
    "the Example License",
    "a commercial license",
    "the Sample Public License",
    "a treaty",
)


def train_licence_model(
    spark: SparkSession,
    templates: Sequence[tuple[str, str]] | None = None,
    labelled: DataFrame | None = None,
    max_labelled: int = 10_000,
    variants: int = 8,
    seed: int = 0,
) -> LicenceModel:
    """Train the classifier on at least ``variants`` augmentations per notice, plus negatives.

    ``templates`` are (family, text) pairs and default to the standard notices. ``labelled``
    optionally supplies extra paragraphs with ``family`` and ``text`` columns, of which at most
    ``max_labelled`` are sampled; a null family is treated as unknown. A quarter of all examples is
    held out to calibrate the temperature and the threshold of the unknown class.
    """
    templates = templates or standard_templates()
    rng = random.Random(seed)
    template_ngrams = _collect_ngrams(_create_paragraphs_df(spark, templates))
    vocabulary = sorted({ngram for _, ngrams in template_ngrams for ngram in ngrams})
    ngram_to_index = {ngram: index for index, ngram in enumerate(vocabulary)}
    keywords = {g for g in vocabulary if " " not in g and not g.isdigit()} - _STOP_WORDS

    paragraphs = _create_paragraphs_df(
        spark, list(_generate_synthetic_paragraphs(templates, variants, rng))
    )
    if labelled is not None:
        valid_labelled = (
            labelled.select("family", "text").fillna(UNKNOWN, ["family"]).dropna()
        )
        paragraphs = paragraphs.union(
            valid_labelled.orderBy(F.xxhash64("family", "text")).limit(max_labelled)
        )
    examples = _collect_ngrams(paragraphs)
    rng.shuffle(examples)
    families = [UNKNOWN, *sorted({family for family, _ in examples} - {UNKNOWN})]

    features = np.zeros((len(examples), len(vocabulary)), np.float32)
    for row, (_, ngrams) in zip(features, examples):
        row[
            [
                ngram_to_index[g]
                for g in ngrams
                if g in ngram_to_index and keywords.intersection(g.split())
            ]
        ] = 1
    targets = np.eye(len(families))[[families.index(family) for family, _ in examples]]
    n_holdout = len(examples) // 4
    weights, intercepts = _fit(features[n_holdout:], targets[n_holdout:])
    logit_scale, unknown_bias = _calibrate(
        features[:n_holdout] @ weights + intercepts, targets[:n_holdout]
    )
    intercepts = logit_scale * intercepts + unknown_bias * (
        np.arange(len(families)) == 0
    )

    template_bigrams = [
        (family, [ngram_to_index[g] for g in ngrams if " " in g])
        for family, ngrams in template_ngrams
    ]
    return LicenceModel(
        families=families,
        grams=ngram_to_index,
        telling_words=sorted(keywords),
        weights=(logit_scale * weights).round(4).tolist(),
        intercepts=intercepts.round(4).tolist(),
        templates=[
            [
                bigrams
                for label, bigrams in template_bigrams
                if label == family and bigrams
            ]
            for family in families
        ],
    )


def _create_paragraphs_df(
    spark: SparkSession, paragraphs: Sequence[tuple[str, str]]
) -> DataFrame:
    rows = [{"family": family, "text": text} for family, text in paragraphs]
    return spark.tvf.inline(
        nested_literal(rows, "array<struct<family: string, text: string>>")
    )


def _collect_ngrams(paragraphs: DataFrame) -> list[tuple[str, list[str]]]:
    """Collect n-grams using the same expressions as the scan, to avoid training/serving skew."""
    ngrams = F.array_distinct(bind_once(extract_words(F.col("text")), extract_ngrams))
    return sorted(map(tuple, paragraphs.select("family", ngrams).collect()))


def _generate_synthetic_paragraphs(
    templates: Sequence[tuple[str, str]], variants: int, rng: random.Random
) -> Iterator[tuple[str, str]]:
    families_by_word = {}
    for family, text in templates:
        for word in text.split():
            families_by_word.setdefault(word, set()).add(family)
    vocabulary = sorted(families_by_word)
    neutral_words = [
        word for word in vocabulary if len(families_by_word[word]) > 2
    ] or [""]

    def augment(text: str) -> str:
        words = text.split()
        if len(words) > 12:
            words = [word for word in words if rng.random() > 0.05]
        noise_words = rng.choices(neutral_words, k=rng.randrange(4))
        return " ".join(
            [
                rng.choice(_NOTICE_PREFIXES),
                *words,
                rng.choice(_NOTICE_SUFFIXES),
                *noise_words,
            ]
        )

    # Related licences have long notices that differ by one word, so those need more examples.
    for family, text in templates:
        yield from (
            (family, augment(text)) for _ in range(variants * (1 + len(text) // 50))
        )
    for _ in range(variants * len(templates) // 24):
        yield UNKNOWN, augment("")
        yield UNKNOWN, augment(
            rng.choice(NOTICE_PHRASES).format(rng.choice(_UNKNOWN_LICENCE_NAMES))
        )
        # Notice words also occur in isolation in ordinary text, so add those as negatives.
        for count in (0, 1, 2, 4, 8, 24):
            yield UNKNOWN, " x ".join(rng.choices(vocabulary, k=count))


def _cross_entropy(logits: np.ndarray, targets: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the mean cross-entropy loss and its gradient with respect to the logits."""
    log_probs = logits - logits.max(axis=1, keepdims=True)
    log_probs -= np.log(np.exp(log_probs).sum(axis=1, keepdims=True))
    return -(targets * log_probs).sum() / len(targets), (
        np.exp(log_probs) - targets
    ) / len(targets)


def _fit(features: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    shape = (features.shape[1] + 1, targets.shape[1])
    l2_penalty = 0.1 / len(targets)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params.reshape(shape)[:-1]
        intercepts = params.reshape(shape)[-1]
        loss, logit_grad = _cross_entropy(features @ weights + intercepts, targets)
        gradient = np.vstack(
            [features.T @ logit_grad + 2 * l2_penalty * weights, logit_grad.sum(axis=0)]
        )
        return loss + l2_penalty * (weights**2).sum(), gradient.ravel()

    params = minimise(objective, np.zeros(shape).ravel(), steps=80).reshape(shape)
    return params[:-1], params[-1]


def _calibrate(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit a logit scale and a bias for the first (unknown) class, using Platt's label smoothing."""
    smoothing = 1 / (targets @ targets.sum(axis=0) + 2)[:, None]
    smoothed_targets = targets * (1 - smoothing) + smoothing / targets.shape[1]
    is_unknown = np.arange(targets.shape[1]) == 0

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, logit_grad = _cross_entropy(
            params[0] * logits + params[1] * is_unknown, smoothed_targets
        )
        return loss, np.array([(logit_grad * logits).sum(), logit_grad[:, 0].sum()])

    return minimise(objective, np.array([1.0, 0.0]), steps=50)
