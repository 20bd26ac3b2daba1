"""Language identification with a byte-level bidirectional GRU."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swabwise.llm import gru
from swabwise.llm.rows import nest_columns, unnest_columns, uniform_hash
from swabwise.llm.words import map_blocks, enumerate_runs, encode_utf8

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
_LETTER_PATTERN = r"\p{L}"
_VALUES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class LanguageSpec:
    """Model and training hyperparameters.

    Training samples at most `max_documents` labelled documents, split evenly across languages, and
    takes a passage of at most `passage_bytes` from each at a seeded offset. Both training and
    prediction process text in consecutive windows of `window_bytes`.
    """

    units: int = 16
    window_bytes: int = 64
    max_documents: int = 8000
    passage_bytes: int = 1024
    steps: int = 250
    batch_windows: int = 64
    learning_rate: float = 0.03
    seed: int = 42


class LanguageModel(NamedTuple):
    """A trained network and the language label of each output class."""

    languages: tuple[str, ...]
    weights: gru.Weights
    window_bytes: int

    def pool(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the mean byte probability and fraction of bytes assigned, per (text, language)."""
        data, offsets = encode_utf8(pc.utf8_lower(texts))
        lengths = np.diff(offsets)
        text_ids, window_ids = enumerate_runs(-(-lengths // self.window_bytes))
        starts = offsets[text_ids] + window_ids * self.window_bytes
        ends = offsets[text_ids + 1]
        prob_sums, label_counts = np.zeros((2, len(texts), len(self.languages)))
        batch_size = max(
            1,
            _VALUES_PER_BATCH // (self.window_bytes * max(self.weights.outputs.shape)),
        )
        for batch_start in range(0, len(text_ids), batch_size):
            batch = slice(batch_start, batch_start + batch_size)
            windows = _extract_windows(
                data, starts[batch], ends[batch], self.window_bytes
            )
            valid_mask = (windows != gru.PADDING)[:, None]
            probs = gru.probabilities(self.weights, windows)
            labels = probs == probs.max(axis=1, keepdims=True)
            np.add.at(prob_sums, text_ids[batch], (probs * valid_mask).sum(axis=0).T)
            np.add.at(
                label_counts, text_ids[batch], (labels & valid_mask).sum(axis=0).T
            )
        byte_counts = np.maximum(lengths, 1)[:, None]
        return np.minimum(prob_sums / byte_counts, 1), label_counts / byte_counts

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return a struct of `lang_pred`, `score` and `lang_share` for each text."""
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores, shares = np.zeros((2, len(texts)))
        if self.languages:
            valid_indices = pc.indices_nonzero(
                pc.match_substring_regex(texts, _LETTER_PATTERN)
            ).to_numpy()
            mean_probs, label_shares = self.pool(texts.take(valid_indices))
            top_indices = np.arange(len(valid_indices)), mean_probs.argmax(axis=1)
            predictions[valid_indices] = np.array(self.languages, object)[
                top_indices[1]
            ]
            scores[valid_indices], shares[valid_indices] = (
                mean_probs[top_indices],
                label_shares[top_indices],
            )
        return pa.StructArray.from_arrays(
            [pa.array(predictions, pa.string()), scores, shares],
            ["lang_pred", "score", "lang_share"],
        )


def fit_language_model(
    docs: DataFrame, spec: LanguageSpec = LanguageSpec()
) -> LanguageModel:
    """Train a model to predict `lang` from `text`, using a sample bounded by `spec`.

    Rows with no language or no letters are ignored; if none remain, the model has no languages.
    Sampling depends only on row content, not on row order or partitioning.
    """
    sample = _sample_training_passages(docs, spec)
    sample_languages = np.array(sample["lang"].to_pylist(), object)
    languages, labels = np.unique(sample_languages, return_inverse=True)
    rng = np.random.default_rng(spec.seed)
    weights = gru.initialize_weights(spec.units, len(languages), rng)
    if len(languages) > 1:
        batches = _iter_training_batches(
            sample["passage"].combine_chunks(), labels, spec, rng
        )
        weights = gru.train(
            weights, batches, spec.learning_rate * np.linspace(1, 0.05, spec.steps)
        )
    return LanguageModel(tuple(languages), weights, spec.window_bytes)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each document's language by pooling per-byte predictions, without a shuffle.

    Adds `lang_pred`, the language with the highest mean probability; `score`, that mean; and
    `lang_share`, the fraction of bytes assigned to it, which is low for mixed-language texts.
    Only `text` is used, so nulls in other columns have no effect and duplicate rows get identical
    results. Ties go to the language that sorts first. Null texts and texts without letters get
    `und` with score 0, as do all texts if the model has no languages. Empty input produces empty
    output.
    """

    @F.arrow_udf("lang_pred string, score double, lang_share double")
    def predict(texts: pa.Array) -> pa.Array:
        return map_blocks(model.predict, texts)

    rows = nest_columns(docs, found=predict(F.make_valid_utf8("text")))
    return unnest_columns(
        rows, **{name: F.col("found")[name] for name in predict.returnType.names}
    )


def _sample_training_passages(docs: DataFrame, spec: LanguageSpec) -> pa.Table:
    labelled_docs = docs.select("doc_id", "lang", "text").where(
        F.col("lang").isNotNull()
    )
    counts = labelled_docs.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    docs_per_lang = spec.max_documents / max(len(counts), 1)
    fractions = F.create_map(
        *[F.lit(x) for lang, count in counts for x in (lang, docs_per_lang / count)]
    )

    sample_hash = uniform_hash(F.lit(spec.seed), "doc_id", "text")
    text_bytes = F.lower(F.make_valid_utf8("text")).cast("binary")
    max_offset = F.greatest(F.octet_length("text") - spec.passage_bytes, F.lit(0))
    start = (uniform_hash(sample_hash) * (max_offset + 1)).cast("int") + 1
    return (
        labelled_docs.where(
            sample_hash < fractions.cast("map<string, double>")[F.col("lang")]
        )
        .where(F.col("text").rlike(_LETTER_PATTERN))
        .select(
            sample_hash.alias("draw"),
            "lang",
            F.substring(text_bytes, start, spec.passage_bytes).alias("passage"),
        )
        .orderBy("draw", "lang")
        .limit(spec.max_documents)
        .toArrow()
    )


def _iter_training_batches(
    passages: pa.Array, labels: np.ndarray, spec: LanguageSpec, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield class-balanced batches indefinitely, truncating some windows to mimic short texts."""
    data, offsets = encode_utf8(passages)
    sample_weights = 1 / np.bincount(labels)[labels]
    while True:
        indices = rng.choice(
            len(labels), spec.batch_windows, p=sample_weights / sample_weights.sum()
        )
        widths = rng.integers(1, 4 * spec.window_bytes, len(indices)).clip(
            max=spec.window_bytes
        )
        min_starts = offsets[indices]
        ends = offsets[indices + 1]
        starts = rng.integers(
            min_starts, np.maximum(ends - widths, min_starts), endpoint=True
        )
        ends = np.minimum(ends, starts + widths)
        yield _extract_windows(data, starts, ends, spec.window_bytes), labels[indices]


def _extract_windows(
    data: bytes, starts: np.ndarray, ends: np.ndarray, width: int
) -> np.ndarray:
    """Return byte windows of shape (time, window), beginning at `starts` and padded from `ends`."""
    positions = starts + np.arange(width)[:, None]
    token_ids = np.frombuffer(data, np.uint8).take(positions, mode="clip")
    return np.where(positions < ends, token_ids, np.int16(gru.PADDING))
