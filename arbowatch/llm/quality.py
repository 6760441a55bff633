"""Co-trained quality classifier: one view reads the text, the other the page's metadata.

Both views learn from a bounded sample of labelled documents. Over a few
rounds, each gives the other the unlabelled documents that it is surest of.
Held-out labels then calibrate both and weigh them against each other.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arbowatch.llm.tokens import NOT_ALPHANUMERIC, mix, separator_table, words_of

#: Most labelled and, unless told otherwise, unlabelled documents that the classifiers learn from.
LABELLED_SAMPLE = 20_000
UNLABELLED_SAMPLE = 5_000
ROUNDS = 3
#: A pseudo-label needs this probability.
CONFIDENT = 0.98
#: Word stems that the text view weighs, the most telling ones of the sample.
STEMS = 400
STEM_BYTES = 5
_SLOTS = 1 << 20
_META = 64

_WHITE = separator_table(b" \t\n\x0b\x0c\r")
_MARKS = separator_table(bytes(b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,'-"))
_CAPITALS = separator_table(bytes(range(65, 91)))
_DIGITS = separator_table(b"0123456789")


@dataclass
class TextFeatures:
    """Style measures of some texts, and the slots of their word stems.

    ``slots[first[i]:first[i + 1]]`` are the stems of text i, one for each word.
    """

    style: np.ndarray
    slots: np.ndarray
    first: np.ndarray


def text_features(texts: pa.Array) -> Iterator[TextFeatures]:
    """Features of whole texts, slice by slice. A null text is empty."""
    for words in words_of(texts, NOT_ALPHANUMERIC, lower=True):
        size, count = np.maximum(1, np.diff(words.offsets)), np.diff(words.first)

        def share(table: np.ndarray) -> np.ndarray:
            seen = np.append(0, np.cumsum(table[words.data], dtype=np.int64))
            return np.diff(seen[words.offsets]) / size

        distinct = np.array(
            [len(set(words.hashes[a:b].tolist())) for a, b in zip(words.first[:-1], words.first[1:], strict=True)])
        style = np.column_stack([
            distinct / np.maximum(1, count) ** 0.9, share(_MARKS), share(_CAPITALS), share(_DIGITS), share(_WHITE),
            np.log1p(count), count < 20,
        ]).astype(np.float32)
        stem = np.zeros(len(words.start), dtype=np.uint64)
        for k in range(STEM_BYTES):
            at = words.start + k
            byte = words.data[np.minimum(at, len(words.data) - 1)]
            byte = np.where(_CAPITALS[byte], byte + 32, byte)
            stem = stem * np.uint64(256) + np.where(at < words.end, byte, 0).astype(np.uint64)
        yield TextFeatures(style, (mix(stem) & np.uint64(_SLOTS - 1)).astype(np.int32), words.first)


def metadata_features(columns: list[pa.Array], rows: int) -> np.ndarray:
    """Each metadata value as one of a few flags per column; numbers by their magnitude."""
    out = np.zeros((rows, _META * max(1, len(columns))), dtype=np.float32)
    for number, column in enumerate(columns):
        for row, value in enumerate(column.to_pylist()):
            if isinstance(value, (int, float)):
                value = int(np.log2(max(0, value) + 1))
            out[row, number * _META + zlib.crc32(str(value).encode()) % _META] = 1
    return out


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -15, 15)))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4, steps: int = 300) -> np.ndarray:
    """Weights of a logistic regression, the last for the constant, by accelerated gradient steps."""
    x = np.column_stack([x, np.ones(len(x))]).astype(np.float32)
    y = y.astype(np.float32)
    weights = ahead = np.zeros(x.shape[1], dtype=np.float32)
    # The largest eigenvalue of the curvature bounds the step.
    probe = np.ones(x.shape[1], dtype=np.float32)
    for _ in range(20):
        probe = x.T @ (x @ probe)
        probe /= np.linalg.norm(probe)
    rate = 1 / (np.linalg.norm(x @ probe) ** 2 / (4 * len(x)) + penalty)
    for step in range(steps):
        slope = x.T @ (_sigmoid(x @ ahead) - y) / len(x) + penalty * ahead
        new = ahead - rate * slope
        ahead, weights = new + np.float32(step / (step + 3)) * (new - weights), new
    return weights


@dataclass
class TextView:
    """Logistic regression over style measures and the most telling stems."""

    slots: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    def matrix(self, texts: TextFeatures) -> np.ndarray:
        place = np.full(_SLOTS, -1, dtype=np.int32)
        place[self.slots] = np.arange(len(self.slots))
        rows = len(texts.style)
        has = np.zeros((rows, len(self.slots)), dtype=np.float32)
        column = place[texts.slots]
        hit = column >= 0
        has[np.repeat(np.arange(rows), np.diff(texts.first))[hit], column[hit]] = 1
        return np.column_stack([(texts.style - self.mean) / self.spread, has])

    def logit(self, texts: TextFeatures) -> np.ndarray:
        return self.matrix(texts) @ self.weights[:-1] + self.weights[-1]

    @classmethod
    def fit(cls, texts: TextFeatures, y: np.ndarray) -> TextView:
        good, bad = np.zeros(_SLOTS), np.zeros(_SLOTS)
        for a, b, label in zip(texts.first[:-1], texts.first[1:], y, strict=True):
            (good if label else bad)[np.unique(texts.slots[a:b])] += 1
        # How far the share of rejected documents that have a stem differs from chance.
        share = (1 - y).mean()
        seen = good + bad
        telling = np.abs(bad - share * seen) / np.sqrt(np.maximum(seen * share * (1 - share), 1e-9) + 1)
        slots = np.argsort(-telling, kind="stable")[:STEMS]
        view = cls(slots, texts.style.mean(axis=0), texts.style.std(axis=0) + np.float32(1e-6), np.zeros(0))
        view.weights = fit_logistic(view.matrix(texts), y)
        return view


@dataclass
class QualityModel:
    """Both views, and how their calibrated logits add up."""

    text: TextView | None
    metadata: np.ndarray
    text_scale: np.ndarray
    metadata_scale: np.ndarray
    blend: np.ndarray

    def probabilities(self, texts: pa.Array, columns: list[pa.Array]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The text view's, the metadata view's and the blended probability of a good document."""
        if self.text is None:
            return (np.ones(len(texts)),) * 3
        a = np.concatenate([self.text.logit(part) for part in text_features(texts)])
        b = metadata_features(columns, len(texts)) @ self.metadata[:-1] + self.metadata[-1]
        a, b = a * self.text_scale[0] + self.text_scale[1], b * self.metadata_scale[0] + self.metadata_scale[1]
        return _sigmoid(a), _sigmoid(b), _sigmoid(a * self.blend[0] + b * self.blend[1] + self.blend[2])


def _sampled(
    docs: DataFrame, labels: DataFrame, text_column: str, metadata: list[str], id_column: str, unlabelled: int
) -> pa.Table:
    """Features of a bounded sample, the same for the same ids: ``good`` is null for unlabelled documents."""
    known = labels.where("quality IS NOT NULL OR toxic IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("sample_id")).agg(
        F.min(F.expr("if(coalesce(quality, 1) > 0 AND coalesce(toxic, 0) = 0, 1, 0)")).alias("good"))
    order = F.xxhash64(F.col("sample_id"), F.lit(7))
    others = docs.select(F.col(id_column).cast("long").alias("sample_id")).join(known, "sample_id", "left_anti").where("sample_id IS NOT NULL")
    chosen = known.orderBy(order).limit(LABELLED_SAMPLE).unionByName(
        others.distinct().orderBy(order).limit(unlabelled).selectExpr("sample_id", "cast(null AS int) AS good"))

    def features(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                found = list(text_features(part.column(1)))
                style = np.concatenate([f.style for f in found])
                stems = [np.unique(f.slots[a:b]) for f in found for a, b in zip(f.first[:-1], f.first[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(2), pa.array(style.tolist(), pa.list_(pa.float64())),
                     pa.array(stems, pa.list_(pa.int32())),
                     pa.array(metadata_features(part.columns[3:], part.num_rows).astype(np.int8).tolist(), pa.list_(pa.int8()))],
                    names=["sample_id", "good", "style", "stems", "metadata"])

    rows = docs.select(F.col(id_column).cast("long").alias("sample_id"), F.col(text_column).alias("text"), *metadata)
    # The sample's size is bounded above, so its ids go to every task.
    rows = rows.join(F.broadcast(chosen), "sample_id")
    # Of rows that share an id, one is learned from: always the same, whatever their order.
    rows = rows.groupBy("sample_id").agg(
        F.min_by(F.struct("text", "good", *metadata), F.struct(F.xxhash64("text"), *metadata)).alias("row")
    ).select("sample_id", "row.*")
    return rows.mapInArrow(
        features, "sample_id long, good int, style array<double>, stems array<int>, metadata array<tinyint>").toArrow()


def train_quality_model(
    docs: DataFrame, labels: DataFrame, metadata: tuple[str, ...] = ("source", "lang", "n_chars"),
    id_column: str = "doc_id", text_column: str = "text", unlabelled_sample: int = UNLABELLED_SAMPLE,
) -> QualityModel:
    """Co-train the two views on at most 20,000 labelled and ``unlabelled_sample`` unlabelled documents.

    The sample's features are held in the driver's memory.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic``; a good document has
    quality 1 and is not toxic. Of repeated labels the worst counts. Without
    labels of both kinds the model accepts everything.
    """
    table = _sampled(docs, labels, text_column, list(metadata), id_column, unlabelled_sample).sort_by("sample_id")
    good = table.column("good").to_pylist()
    known = np.array([i for i, g in enumerate(good) if g is not None], dtype=int)
    free = np.array([i for i, g in enumerate(good) if g is None], dtype=int)
    label = np.array([-1 if g is None else g for g in good], dtype=np.float64)
    if len(known) < 10 or len(set(label[known])) < 2:
        return QualityModel(None, np.zeros(0), *(np.zeros(0),) * 3)
    style = np.array(table.column("style").to_pylist(), dtype=np.float32)
    stems = [s.values.to_numpy() for s in table.column("stems")]
    meta = np.array(table.column("metadata").to_pylist(), dtype=np.float32)
    held, train = known[::5], np.delete(known, np.s_[::5])

    def pick(rows: np.ndarray) -> TextFeatures:
        chosen = [stems[i] for i in rows]
        return TextFeatures(style[rows], np.concatenate(chosen), np.cumsum([0, *map(len, chosen)]))

    for_text, for_meta = {i: label[i] for i in train}, {i: label[i] for i in train}
    for turn in range(ROUNDS):
        rows = np.array(sorted(for_text))
        text = TextView.fit(pick(rows), np.array([for_text[i] for i in rows]))
        rows = np.array(sorted(for_meta))
        metadata_view = fit_logistic(meta[rows], np.array([for_meta[i] for i in rows]))
        if turn == ROUNDS - 1 or not len(free):
            break
        for teacher, pupil in (
            (_sigmoid(text.logit(pick(free))), for_meta),
            (_sigmoid(meta[free] @ metadata_view[:-1] + metadata_view[-1]), for_text),
        ):
            sure = np.abs(teacher - 0.5) >= CONFIDENT - 0.5
            pupil.update(zip(free[sure].tolist(), np.round(teacher[sure]).tolist(), strict=True))

    a = text.logit(pick(held))
    b = meta[held] @ metadata_view[:-1] + metadata_view[-1]
    if len(set(label[held])) < 2:
        return QualityModel(text, metadata_view, np.array([1.0, 0.0]), np.array([1.0, 0.0]), np.array([1.0, 0.0, 0.0]))
    scales = [fit_logistic(x[:, None], label[held], 1e-3) for x in (a, b)]
    both = np.column_stack([x * s[0] + s[1] for x, s in zip((a, b), scales, strict=True)])
    return QualityModel(text, metadata_view, *scales, fit_logistic(both, label[held], 1e-3))


def quality_scores(
    model: QualityModel, text_column: str = "text", metadata: tuple[str, ...] = ("source", "lang", "n_chars")
) -> Column:
    """A struct column: ``text``, ``metadata`` and blended ``score``, each a probability from 0 to 1."""

    def score(texts: pa.Array, *columns: pa.Array) -> pa.Array:
        parts = [
            model.probabilities(texts.slice(at, 500), [c.slice(at, 500) for c in columns])
            for at in range(0, len(texts), 500)
        ]
        made = [np.concatenate([p[k] for p in parts]) if parts else np.zeros(0) for k in range(3)]
        return pa.StructArray.from_arrays([pa.array(m, pa.float64()) for m in made], names=["text", "metadata", "score"])

    return F.arrow_udf(score, "text double, metadata double, score double")(F.col(text_column), *map(F.col, metadata))
