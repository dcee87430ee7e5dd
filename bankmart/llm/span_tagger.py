"""A word-level span tagger, trained from annotated spans or document-level labels."""

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np

from bankmart.llm import crf
from bankmart.llm.fitting import fit_logistic_regression, sigmoid
from bankmart.llm.tasks import lengths_to_offsets

WORD = re.compile(r"\w+")
# Minimum probability for a word to be included in a span.
SPAN_PROBABILITY = 0.5
# A document is scored by its highest-scoring window of this many words, to avoid length bias.
PASSAGE_WORDS = 200
# A stem or word can be a cue if it is this many times as frequent in positive as in negative texts.
CUE_LIFT = 12

_MIN_PASSAGE_WORDS = 25
_REGULARIZATION = 0.1
_FIT_STEPS = 40
_NEGLIGIBLE_WEIGHT = 1e-3
_WORD_CACHE_SIZE = 2**18
_SKETCH_SIZE = 8
_STEM_CHARS = (7, 6, 5, 4)
_ENDING_CHARS = 5

Span = tuple[int, int]


def features_of(word: str) -> tuple[str, ...]:
    """Return the word, its prefix stems and, last, its suffix. Affixes generalise to unseen forms."""
    word = word.lower()
    stems = [f"{length}:{word[:length]}" for length in _STEM_CHARS]
    return word, *stems, f"-{word[-_ENDING_CHARS:]}"


@dataclass(frozen=True)
class Example:
    """A labelled text. Positive examples may include annotated ``spans``, in code points."""

    text: str
    is_positive: bool
    spans: Sequence[Span] | None = None


@dataclass(frozen=True)
class TaggerModel:
    """JSON-serialisable weights of a conditional random field (see ``crf``).

    ``verdict`` holds the logistic regression coefficients that map the output of
    ``_compute_passage_features`` to the log odds that a text is positive.
    """

    weights: Mapping[str, float]
    bias: float
    bond: float
    verdict: Sequence[float]


_ALL_NEGATIVE_MODEL = TaggerModel({}, bias=-30.0, bond=0.0, verdict=(-30.0, 0.0, 0.0))


class Tagger:
    """Scores and tags texts with a ``TaggerModel``."""

    def __init__(self, model: TaggerModel):
        def score_word(word: str) -> float:
            return model.bias + sum(
                filter(None, map(model.weights.get, features_of(word)))
            )

        self._score = lru_cache(_WORD_CACHE_SIZE)(score_word)
        self._model = model

    def tag(
        self, texts: Sequence[str]
    ) -> tuple[list[float], list[list[tuple[int, int, float]]]]:
        """Return each text's score and its spans as (start, end, maximum word probability)."""
        words_by_text = [WORD.findall(text) for text in texts]
        offsets = lengths_to_offsets([len(words) for words in words_by_text])
        scores = np.fromiter(
            map(self._score, chain.from_iterable(words_by_text)), float, offsets[-1]
        )
        marginals = np.split(
            crf.ForwardBackward(scores, self._model.bond, offsets).marginals(),
            offsets[1:-1],
        )
        return list(map(self._judge, marginals)), list(
            map(_extract_spans, texts, marginals)
        )

    def _judge(self, marginals: np.ndarray) -> float:
        if not marginals.size:
            return 0.0
        return float(
            sigmoid(_compute_passage_features(marginals) @ self._model.verdict)
        )


def _compute_passage_features(marginals: np.ndarray) -> np.ndarray:
    """Return the features of a text's highest-scoring passage.

    These are an intercept and the log-scaled expected count and density of tagged words.
    """
    window_size = min(PASSAGE_WORDS, len(marginals))
    prefix_sums = np.append(0, marginals.cumsum())
    max_tagged = (
        prefix_sums[window_size:] - prefix_sums[: len(prefix_sums) - window_size]
    ).max()
    return np.append(
        1,
        np.log1p(
            [
                max_tagged,
                max_tagged * PASSAGE_WORDS / max(window_size, _MIN_PASSAGE_WORDS),
            ]
        ),
    )


def _extract_spans(text: str, marginals: np.ndarray) -> list[tuple[int, int, float]]:
    in_span = marginals >= SPAN_PROBABILITY
    if not in_span.any():
        return []
    word_offsets = [word.span() for word in WORD.finditer(text)]
    runs = np.flatnonzero(np.diff(in_span, prepend=False, append=False)).reshape(-1, 2)
    return [
        (word_offsets[start][0], word_offsets[stop - 1][1], marginals[start:stop].max())
        for start, stop in runs
    ]


def train(examples: Sequence[Example]) -> TaggerModel:
    """Train a tagger. If no word is labelled positive, return a model that tags nothing.

    Word labels come from each example's spans. Positive examples without spans are weakly labelled
    by the words that contain a cue; see ``_select_cue_features``. A logistic regression is then
    fitted on the passage features to classify whole texts.
    """
    vocabulary: dict[str, int] = {}
    documents = [
        _encode_as_ids(WORD.findall(example.text), vocabulary) for example in examples
    ]
    is_positive = np.array([example.is_positive for example in examples], bool)
    if not vocabulary or not is_positive.any():
        return _ALL_NEGATIVE_MODEL

    features = chain.from_iterable(map(features_of, vocabulary))
    word_features = _encode_as_ids(features, {}).reshape(len(vocabulary), -1)
    has_cue = _flag_cue_words(word_features, documents, is_positive)
    word_labels = [
        _build_word_labels(example, has_cue[tokens])
        for example, tokens in zip(examples, documents)
    ]
    if not any(map(np.any, word_labels)):
        return _ALL_NEGATIVE_MODEL

    fitted_crf = crf.fit(
        word_features, documents, word_labels, _REGULARIZATION, _FIT_STEPS
    )
    weights = {
        name: weight
        for word, feature_ids in zip(vocabulary, word_features)
        for name, weight in zip(
            features_of(word), fitted_crf.features[feature_ids].tolist()
        )
        if abs(weight) > _NEGLIGIBLE_WEIGHT
    }
    passage_features = np.array(
        list(map(_compute_passage_features, fitted_crf.marginals))
    )
    coefficients = fit_logistic_regression(
        passage_features, is_positive, _REGULARIZATION, _FIT_STEPS
    )
    return TaggerModel(weights, fitted_crf.bias, fitted_crf.bond, coefficients.tolist())


def _encode_as_ids(terms: Iterable[str], vocabulary: dict[str, int]) -> np.ndarray:
    return np.fromiter(
        (vocabulary.setdefault(term.lower(), len(vocabulary)) for term in terms),
        np.int32,
    )


def _build_word_labels(example: Example, has_cue: np.ndarray) -> np.ndarray:
    if not example.is_positive or example.spans is None:
        return has_cue & example.is_positive
    span_mask = np.zeros(len(example.text), bool)
    for start, end in example.spans:
        span_mask[start:end] = True
    words = WORD.finditer(example.text)
    return np.array(
        [span_mask[word.start() : word.end()].any() for word in words], bool
    )


def _flag_cue_words(
    word_features: np.ndarray, documents: Sequence[np.ndarray], is_positive: np.ndarray
) -> np.ndarray:
    unique_indices = _find_unique_documents(documents)
    stems = word_features[:, :-1]
    doc_features = [stems[np.unique(documents[i])].ravel() for i in unique_indices]
    return _select_cue_features(
        doc_features, is_positive[unique_indices], word_features.max() + 1
    )[stems].any(axis=1)


def _find_unique_documents(documents: Sequence[np.ndarray]) -> list[int]:
    """Return the indices of documents that are not near duplicates of earlier ones.

    Duplicates are detected with a bottom-k sketch of trigram hashes. Without deduplication, copies
    of one positive text would make each of its rare words look like a cue.
    """
    seen_hashes: set[int] = set()
    unique_indices = []
    for i, tokens in enumerate(documents):
        word_ids = tokens.tolist()
        sketch = sorted(set(map(hash, zip(word_ids, word_ids[1:], word_ids[2:]))))[
            :_SKETCH_SIZE
        ]
        if 2 * len(seen_hashes.intersection(sketch)) <= len(sketch):
            unique_indices.append(i)
        seen_hashes.update(sketch)
    return unique_indices


def _select_cue_features(
    doc_features: Sequence[np.ndarray], is_positive: np.ndarray, size: int
) -> np.ndarray:
    """Return a mask over ``size`` features marking the cues, those that predict a positive label.

    Each document is represented by the features of its distinct words. First, select features that
    occur in multiple positive documents and are significantly overrepresented there, correcting for
    the number of features tested. Then greedily cover the positive documents that still have no
    cue, each time adding the feature found in the most of them and in no negative document.
    """

    def count_features(feature_arrays: Sequence[np.ndarray]) -> np.ndarray:
        return np.bincount(
            np.concatenate([np.empty(0, np.int64), *feature_arrays]), minlength=size
        )

    distinct_features = [np.unique(features) for features in doc_features]
    positive_indices = np.flatnonzero(is_positive)
    positive_counts = count_features([doc_features[i] for i in positive_indices])
    total_counts = count_features(doc_features)
    base_rate = (positive_counts.sum() + 1) / (total_counts.sum() + 2)
    precision = (positive_counts / total_counts.clip(1)).clip(1e-9, 1 - 1e-9)
    positive_lift = precision / base_rate
    negative_lift = (1 - precision) / (1 - base_rate)
    log_likelihood_ratio = positive_counts * np.log(positive_lift) + (
        total_counts - positive_counts
    ) * np.log(negative_lift)
    has_support = count_features([distinct_features[i] for i in positive_indices]) > 1
    is_cue = (
        has_support
        & (positive_lift / negative_lift >= CUE_LIFT)
        & (log_likelihood_ratio >= np.log(size))
    )

    while uncovered := [
        i for i in positive_indices if not is_cue[distinct_features[i]].any()
    ]:
        coverage = count_features([distinct_features[i] for i in uncovered]) * (
            positive_counts == total_counts
        )
        if coverage.max() < 2:
            break
        occurrences = count_features([doc_features[i] for i in uncovered])
        is_cue[np.argmax(occurrences * (coverage == coverage.max()))] = True
    return is_cue
