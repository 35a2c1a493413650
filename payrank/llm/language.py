"""Language identification with a byte-level convolutional network.

Each text is split into fixed-size windows of UTF-8 bytes, and every window is classified. The window
probabilities are averaged, weighted by letter count, so that digits and markup carry no weight.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from payrank.llm import byte_cnn
from payrank.llm.batches import Ragged, lengths_to_offsets, apply_text_kernel
from payrank.llm.tables import SAMPLE_KEY, balanced_sample
from payrank.sources.outputs import Output

UNDETERMINED = "und"
WINDOW_BYTES = 128
MIN_SCORE = 0.4

_PAD_BYTE = b" "
_PREDICTION_SCHEMA = "lang_pred string, score double"


@dataclass(frozen=True)
class LanguageModel:
    """A classifier with one output per language. `network` is None if there was no training data."""

    languages: list[str]
    network: byte_cnn.ByteCnn | None

    def predict(self, text: Column | str) -> Column:
        """Return a struct of lang_pred and score, its mean probability. Ties are broken by code point order.

        Null texts and texts without letters get `und` with score 0, as do all texts if the model has no languages.
        """
        languages, network = self.languages, self.network
        return apply_text_kernel(
            lambda texts: _predict(texts, languages, network), text, _PREDICTION_SCHEMA
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add lang_pred and score to every row, overwriting any existing columns with those names."""
        prediction = self.predict("text")
        return docs.withColumns(
            {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
        )

    def keep_identified(
        self, docs: DataFrame, min_score: float = MIN_SCORE
    ) -> DataFrame:
        """Filter to rows whose text scores above `min_score` for a known language, leaving them unchanged."""
        return docs.where(self.predict("text")["score"] > min_score)

    def save(self, output: Output) -> None:
        """Publish the model as the next version of `output`."""
        arrays = (
            [*self.network.banks, self.network.weights, self.network.biases]
            if self.network
            else []
        )
        output.record(
            languages=self.languages, arrays=[values.tolist() for values in arrays]
        )

    @classmethod
    def load(cls, output: Output) -> "LanguageModel":
        """Load the latest model saved in `output`."""
        metadata = output.current().facts
        arrays = [np.array(values, np.float32) for values in metadata["arrays"]]
        return cls(
            metadata["languages"],
            byte_cnn.ByteCnn(arrays[:-2], *arrays[-2:]) if arrays else None,
        )


def fit_language_model(
    docs: DataFrame,
    max_documents: int = 10_000,
    windows_per_document: int = 8,
    widths: tuple[int, ...] = (2, 3, 4),
    n_filters: int = 16,
    steps: int = 600,
) -> LanguageModel:
    """Train a language classifier on documents with a non-null `lang` label and at least one letter.

    The network is fitted on a sample of at most `max_documents`, balanced across languages and selected by
    a hash of doc_id. Each document contributes at most `windows_per_document` evenly spaced windows.
    `n_filters` is per kernel width; increase it and `steps` when training on dozens of languages.
    """
    sample = balanced_sample(
        docs.select("doc_id", "lang", "text"), "lang", "doc_id", max_documents
    )
    windows = apply_text_kernel(
        lambda texts: _sample_windows(texts, windows_per_document), "text", "binary"
    )
    examples = sample.select("lang", windows.alias("windows"), SAMPLE_KEY).orderBy(
        SAMPLE_KEY, "lang", "windows"
    )
    rows = [row for row in examples.limit(max_documents).collect() if row.windows]
    if not rows:
        return LanguageModel([], None)

    languages = sorted({row.lang for row in rows})
    labels = np.repeat(
        [languages.index(row.lang) for row in rows],
        [len(row.windows) // WINDOW_BYTES for row in rows],
    )
    inputs = np.frombuffer(b"".join(row.windows for row in rows), np.uint8).reshape(
        -1, WINDOW_BYTES
    )
    return LanguageModel(
        languages,
        byte_cnn.train(inputs, labels, widths, n_filters, steps, _PAD_BYTE[0]),
    )


def _split_into_windows(texts: pa.Array) -> Ragged:
    """Split each text into windows, padding the last with spaces. Texts without letters have no windows."""
    normalized = pc.if_else(
        pc.match_substring_regex(texts, r"\pL"), pc.ascii_lower(texts), ""
    )
    counts = -(-pc.binary_length(normalized).to_numpy() // WINDOW_BYTES)
    encoded = normalized.cast(pa.binary()).to_numpy(zero_copy_only=False)
    padded = b"".join(
        data.ljust(count * WINDOW_BYTES, _PAD_BYTE)
        for data, count in zip(encoded, counts.tolist())
    )
    return Ragged(
        np.frombuffer(padded, np.uint8).reshape(-1, WINDOW_BYTES),
        lengths_to_offsets(counts),
    )


def _sample_windows(texts: pa.Array, max_windows: int) -> pa.Array:
    sampled = (
        windows[
            np.linspace(0, len(windows) - 1, min(max_windows, len(windows)), dtype=int)
        ]
        for windows in _split_into_windows(texts).rows()
    )
    return pa.array([windows.tobytes() for windows in sampled], pa.binary())


def _predict(
    texts: pa.Array, languages: list[str], network: byte_cnn.ByteCnn | None
) -> pa.Array:
    weighted_probs = np.zeros((len(texts), len(languages) + 1))
    if network is not None:
        windows = _split_into_windows(texts)
        # Approximate the letter count as lowercase ASCII letters plus the lead bytes of multi-byte characters.
        letter_counts = (
            (windows.values - ord("a") < 26) | (windows.values >= 0xC0)
        ).sum(axis=1, keepdims=True)
        np.add.at(
            weighted_probs[:, 1:],
            windows.row_numbers,
            network.probabilities(windows.values) * letter_counts,
        )
    scores = weighted_probs.max(axis=1) / weighted_probs.sum(axis=1).clip(
        min=np.finfo(float).tiny
    )
    predictions = pa.array([UNDETERMINED, *languages]).take(
        weighted_probs.argmax(axis=1)
    )
    return pa.StructArray.from_arrays([predictions, scores], ["lang_pred", "score"])
