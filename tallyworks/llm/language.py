"""Language identification with a byte-level convolutional network.

The network is trained on a bounded sample of windows from labelled texts. At inference, each text
is split into windows that cover all of it, and their probabilities are averaged, weighted by
length. The score therefore approximates the fraction of the text in the predicted language.
Prediction is a column expression and requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    explode,
    length,
    lit,
    map_from_arrays,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tallyworks.llm import frames
from tallyworks.llm.batches import (
    split_into_chunks,
    to_byte_buffer,
    iter_slices_by_bytes,
)
from tallyworks.llm.byte_network import PADDING_BYTE, ByteCNN

UNDETERMINED = "und"
WINDOW_BYTES = 96

_BATCH_BYTES = 1024 * 1024


@dataclass(frozen=True)
class LanguageModel:
    """A classifier over ``languages``. ``network`` is None if there was no training data."""

    languages: tuple[str, ...]
    network: ByteCNN | None

    def predict(self, text: Column) -> Column:
        """Return a struct of the predicted ``lang`` and its ``score``, breaking ties alphabetically.

        The result is ``und`` with score 0 for null text, text without letters, or an empty model.
        """

        @arrow_udf("lang string, score double")
        def predict_language(texts: pa.Array) -> pa.Array:
            probabilities = np.zeros((len(texts), 1 + len(self.languages)))
            for batch_slice in (
                iter_slices_by_bytes(texts, _BATCH_BYTES) if self.network else ()
            ):
                probabilities[batch_slice, 1:] = self._shares(texts[batch_slice])
            labels = pa.array([UNDETERMINED, *self.languages]).take(
                probabilities.argmax(axis=1)
            )
            scores = probabilities.max(axis=1).clip(0, 1)
            return pa.StructArray.from_arrays([labels, scores], ["lang", "score"])

        return predict_language(when(_has_letter(text), text).otherwise(""))

    def _shares(self, texts: pa.Array) -> np.ndarray:
        windows, text_indices, lengths = _split_into_windows(texts)
        weighted = self.network.probabilities(windows) * lengths[:, None]
        sums = np.column_stack(
            [np.bincount(text_indices, column, len(texts)) for column in weighted.T]
        )
        return sums / np.bincount(text_indices, lengths, len(texts)).clip(1)[:, None]


def train_language_model(
    labelled: DataFrame,
    *,
    sample_windows: int = 40_000,
    most_languages: int = 1_000,
    steps: int = 400,
    seed: int = 0,
) -> LanguageModel:
    """Train a classifier on the rows with a non-null ``lang`` and at least one letter in ``text``.

    At most ``sample_windows`` windows are sampled, from anywhere in the texts. Each language is
    sampled in proportion to the square root of its text volume, which upweights rare languages
    without letting a few mislabelled texts compete with their true label. Sampling is based on
    content hashes, so the model does not depend on partitioning. More than ``most_languages``
    labels raise ``ValueError``, and no labels give an empty model. Increase ``steps`` with the
    number of languages.
    """
    text = frames.text_or_empty()
    training_df = labelled.filter(col("lang").isNotNull() & _has_letter(text)).select(
        col("lang").cast("string"), text.cast("binary").alias("bytes")
    )
    num_windows = ceil(length("bytes") / WINDOW_BYTES)
    window_counts = dict(
        training_df.groupBy("lang").agg(F.sum(num_windows)).take(most_languages + 1)
    )
    if len(window_counts) > most_languages:
        raise ValueError(f"The labels name more than {most_languages} languages.")
    if not window_counts:
        return LanguageModel((), None)

    weights = [count**0.5 for count in window_counts.values()]
    sample_rates = [sample_windows / sum(weights) / weight for weight in weights]
    sample_rate = map_from_arrays(lit(list(window_counts)), lit(sample_rates))[
        col("lang")
    ]
    sampling_input = struct(
        "bytes", xxhash64("bytes", lit(seed)).alias("key"), sample_rate.alias("chance")
    )
    sample = (
        training_df.select(
            "lang",
            explode(frames.evaluate_once(sampling_input, _sample_text_windows)).alias(
                "window"
            ),
        )
        .distinct()
        .orderBy(xxhash64("window"), "lang")
        .limit(sample_windows)
        .toArrow()
    )
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    windows = _split_into_windows(sample["window"].combine_chunks())[0]
    return LanguageModel(tuple(languages), ByteCNN.train(windows, labels, steps, seed))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, ``lang_pred`` and ``score``, based only on its full text.

    Text that is null, empty or has no letters gets ``und`` with score 0. Null ids and duplicate
    rows are preserved, other columns are ignored, and empty input gives empty output.
    """
    predictions = docs.select(
        frames.doc_id(), model.predict(frames.text_or_empty()).alias("guess")
    )
    return predictions.select(
        "doc_id", col("guess.lang").alias("lang_pred"), "guess.score"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep the rows scoring at least ``min_score`` in one of ``languages``, with all their columns.

    ``languages`` defaults to all of the model's languages. Texts without letters are always
    dropped. If the model is empty and ``languages`` is not given, all other rows are kept.
    """
    text = frames.text_or_empty()
    if not model.languages and languages is None:
        return docs.filter(_has_letter(text))
    prediction = model.predict(text)
    is_allowed = prediction["lang"].isin(
        *(model.languages if languages is None else languages)
    )
    return docs.filter(
        _has_letter(text) & is_allowed & (prediction["score"] >= min_score)
    )


def _sample_text_windows(draw: Column) -> Column:
    """Sample each window of a text's ``bytes`` with probability ``chance``, seeded by ``key``."""
    starts = sequence(lit(1), length(draw["bytes"]), lit(WINDOW_BYTES))
    sampled_starts = F.filter(
        starts, lambda start: frames.uniform(draw["key"], start) <= draw["chance"]
    )
    return transform(
        sampled_starts, lambda start: substring(draw["bytes"], start, WINDOW_BYTES)
    )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _split_into_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return padded byte windows covering the texts, with their text indices and unpadded lengths.

    ASCII letters are lowercased, since all-caps text is too rare to be learned separately.
    """
    data, offsets = to_byte_buffer(texts)
    data = np.frombuffer(data.tobytes().lower(), np.uint8)
    text_indices, starts = split_into_chunks(np.diff(offsets), WINDOW_BYTES)
    lengths = np.minimum(np.diff(offsets)[text_indices] - starts, WINDOW_BYTES)
    windows = np.full((len(text_indices), WINDOW_BYTES), PADDING_BYTE, np.uint8)
    windows[np.arange(WINDOW_BYTES) < lengths[:, None]] = data
    return windows, text_indices, lengths
