"""Language identification with error-correcting output codes (Dietterich and Bakiri, 1995).

Each language is assigned a codeword. For each bit, a logistic classifier on hashed character
n-grams separates the languages with that bit set from the rest. Loss-weighted decoding (Escalera,
Pujol and Radeva, 2010) then selects the codeword nearest to the classifiers' margins, weighting
each bit by its training accuracy for that language. The other bits correct a misclassified one.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from sys import maxunicode

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    StringType,
    StructField,
    StructType,
)

from orelens.llm.tasks import Batches, map_batches, map_rows, text_slices

UNDETERMINED = "und"
PREDICTION_FIELDS = (
    StructField("lang_pred", StringType()),
    StructField("score", DoubleType()),
    StructField("runner_up", StringType()),
    StructField("ambiguous", BooleanType()),
)

_MAX_NGRAM_LENGTH = 4
_FEATURE_BITS = 15
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_DOCUMENTS_PER_FIT = 2_000
_EXCERPTS_PER_DOCUMENT = 4
_MAX_EXCERPT_LENGTH = 8
_EPOCHS = 3
_LEARNING_RATE = 0.5
_MAX_EXHAUSTIVE_CODE_LANGUAGES = 5


@dataclass(frozen=True)
class LanguageModel:
    """Codewords and per-bit classifiers. Model size depends only on the number of languages."""

    languages: tuple[str, ...]
    code: np.ndarray
    weights: np.ndarray
    bit_trust: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Return language probabilities, which decrease with loss-weighted codeword distance."""
        distances = (self.bit_trust * np.logaddexp(0, -self.code * margins)).sum(axis=1)
        # Codewords differ in about half their bits, so doubling a distance gap gives log odds.
        odds = np.exp(2 * (distances.min() - distances))
        return odds / odds.sum()

    def predict(
        self, text: str | None, min_lead: float
    ) -> tuple[str, float, str | None, bool]:
        features, values = ngram_features(text or "")
        if not len(features) or not self.languages:
            return UNDETERMINED, 0.0, None, False
        if len(self.languages) == 1:
            return self.languages[0], 1.0, None, False
        probs = self.decode(values @ self.weights.take(features, axis=0))
        best, second = np.argsort(-probs, kind="stable")[:2]
        ambiguous = bool(probs[best] - probs[second] < min_lead)
        return (
            self.languages[best],
            float(probs[best]),
            self.languages[second],
            ambiguous,
        )


def fit_language_model(
    labelled_df: DataFrame, sample_size: int = 8_000
) -> LanguageModel:
    """Train on ``text`` and ``lang`` from about ``sample_size`` rows, balanced across languages.

    Whole texts are sampled by hash, so the sample is independent of the input partitioning. Tasks
    train on partitions of the sample in parallel, and their weights are averaged.

    Rows with a null text or language are dropped, and duplicate rows count once. Other columns are
    ignored. If there are no labelled rows, the model has no languages.
    """
    valid_df = labelled_df.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    ).dropna()
    lang_counts = dict(valid_df.groupBy("lang").count().collect())
    languages = tuple(sorted(lang_counts))
    code = build_codewords(len(languages))
    weights = np.zeros((1 << _FEATURE_BITS, code.shape[1]), np.float32)
    correct = np.ones(code.shape)
    if len(languages) > 1:
        examples = _build_training_examples(valid_df, lang_counts, sample_size)
        fit = partial(_fit_bit_classifiers, dict(zip(languages, code)))
        results = map_rows(examples, fit, "weights binary, right binary").collect()
        for part_weights, part_correct in results:
            weights += np.frombuffer(part_weights, np.float32).reshape(
                weights.shape
            ) / len(results)
            correct += np.frombuffer(part_correct).reshape(code.shape)
    return LanguageModel(
        languages, code, weights, correct / correct.sum(axis=1, keepdims=True)
    )


def identify_language(
    documents: DataFrame, model: LanguageModel, min_lead: float = 0.2
) -> DataFrame:
    """Add ``lang_pred``, ``score``, ``runner_up`` and ``ambiguous``, using only the full ``text``.

    ``score`` is the predicted language's probability. A prediction is ambiguous if its score
    exceeds the runner-up's by less than ``min_lead``. Ties go to the language that sorts first.

    Texts that are null or contain no letters get ``und`` and score 0, as do all texts if the model
    has no languages. Rows are classified independently, so duplicates are preserved. Existing
    columns with the same names as the added ones are replaced.
    """
    documents = documents.drop(*(field.name for field in PREDICTION_FIELDS))
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def predict_batches(batches: Batches) -> Iterator[list]:
        for batch in text_slices(batches):
            texts = batch["text"].to_pylist()
            yield [
                *batch.columns,
                *zip(
                    *(broadcast_model.value.predict(text, min_lead) for text in texts)
                ),
            ]

    return map_batches(
        documents, predict_batches, StructType([*documents.schema, *PREDICTION_FIELDS])
    )


def drop_unclear_language(
    documents: DataFrame, model: LanguageModel, min_lead: float = 0.2
) -> DataFrame:
    """Drop rows whose predicted language is ``und`` or ambiguous. The schema is unchanged."""
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def filter_batches(batches: Batches) -> Iterator[list]:
        for batch in text_slices(batches):
            predictions = (
                broadcast_model.value.predict(text, min_lead)
                for text in batch["text"].to_pylist()
            )
            is_confident = [
                lang != UNDETERMINED and not ambiguous
                for lang, _, _, ambiguous in predictions
            ]
            yield batch.filter(is_confident).columns

    return map_batches(documents, filter_batches, documents.schema)


def build_codewords(num_languages: int) -> np.ndarray:
    """Build the code matrix, with one row of +1 and -1 values per language.

    Small language sets use an exhaustive code, with one bit per binary split. Larger sets use rows
    of a Hadamard matrix, any two of which differ in half of their bits.
    """
    rows = np.arange(num_languages)[:, None]
    if num_languages <= _MAX_EXHAUSTIVE_CODE_LANGUAGES:
        bits = (np.arange(1, 1 << max(num_languages - 1, 0)) >> rows) & 1
    else:
        bits = (
            np.bitwise_count(np.arange(1, 1 << (num_languages - 1).bit_length()) & rows)
            & 1
        )
    return np.where(bits, 1, -1).astype(np.float32)


def ngram_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return hashed lower-case character n-grams and square roots of their relative frequencies.

    Square-root scaling keeps frequent words from dominating. Text without letters has no features.
    """
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    is_letter = _letter_lookup_table().take(code_points)
    if not is_letter.any():
        return np.empty(0, np.uint16), np.empty(0, np.float32)
    # Collapse each run of non-letters into a single separator.
    keep_mask = np.concatenate(([True], is_letter[1:] | is_letter[:-1]))
    symbols = (code_points * is_letter)[keep_mask] + np.uint32(1)
    ngrams = [symbols * _HASH_MULTIPLIER]
    for offset in range(1, _MAX_NGRAM_LENGTH):
        ngrams.append((ngrams[-1][:-1] ^ symbols[offset:]) * _HASH_MULTIPLIER)
    hashed = np.concatenate(ngrams) >> (32 - _FEATURE_BITS)
    features, counts = np.unique(hashed, return_counts=True)
    return features.astype(np.uint16), np.sqrt(counts / len(hashed), dtype=np.float32)


@cache
def _letter_lookup_table() -> np.ndarray:
    return np.strings.isalpha(np.arange(maxunicode + 1, dtype=np.uint32).view("U1"))


def _build_training_examples(
    df: DataFrame, lang_counts: dict[str, int], sample_size: int
) -> DataFrame:
    """Sample, featurize and partition the training texts. Random excerpts simulate short texts."""
    quota = sample_size / len(lang_counts)
    num_partitions = int(
        np.ceil(sum(min(n, quota) for n in lang_counts.values()) / _DOCUMENTS_PER_FIT)
    )
    fractions = F.create_map(
        *(F.lit(x) for lang, n in lang_counts.items() for x in (lang, quota / n))
    )
    hashed_df = df.withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64("text", "lang"), 1)
    )
    sample = hashed_df.filter(
        F.col("draw") / 2.0**63 < fractions[F.col("lang")]
    ).distinct()

    def featurize(rows: Iterator[tuple]) -> Iterator[tuple]:
        for lang, text, row_hash in rows:
            rng = np.random.default_rng(row_hash)
            words = text.split()
            starts = rng.integers(max(len(words), 1), size=_EXCERPTS_PER_DOCUMENT)
            ends = starts + rng.integers(_MAX_EXCERPT_LENGTH, size=len(starts)) + 1
            for example in (
                text,
                *(" ".join(words[a:b]) for a, b in zip(starts, ends)),
            ):
                features, values = ngram_features(example)
                yield row_hash % num_partitions, rng.random(), lang, features.tobytes(), values.tobytes()

    schema = "part int, turn double, lang string, features binary, values binary"
    return (
        map_rows(sample, featurize, schema)
        .repartitionById(num_partitions, "part")
        .drop("part")
    )


def _fit_bit_classifiers(
    code: dict[str, np.ndarray], part: Iterator[tuple]
) -> Iterator[tuple]:
    """Fit all bit classifiers with AdaGrad and count correct predictions in the last epoch."""
    if not (examples := sorted(part)):
        return
    num_bits = len(next(iter(code.values())))
    weights = np.zeros((1 << _FEATURE_BITS, num_bits), np.float32)
    squared_grads = np.full_like(weights, 1e-3)
    for _ in range(_EPOCHS):
        correct = {lang: np.zeros(num_bits) for lang in code}
        for _, lang, feature_bytes, value_bytes in examples:
            features = np.frombuffer(feature_bytes, np.uint16).astype(np.intp)
            values = np.frombuffer(value_bytes, np.float32)
            active_weights = weights.take(features, axis=0)
            margins = code[lang] * (values @ active_weights)
            correct[lang] += margins > 0
            step = np.outer(values, code[lang] * (1 - np.tanh(margins / 2)) / 2)
            squared_grads[features] = accumulated = (
                squared_grads.take(features, axis=0) + step * step
            )
            weights[features] = active_weights + _LEARNING_RATE * step / np.sqrt(
                accumulated
            )
    yield weights.tobytes(), np.array(list(correct.values())).tobytes()
