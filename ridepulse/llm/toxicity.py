"""Toxic texts, by a support vector machine over a subsequence string kernel.

Two strings are alike as far as they share subsequences of three letters, each
counted less the more letters lie between its own (Lodhi et al., 2002). Inserted
signs and letters ("i.d.i.o.t", "idiiot") and changed endings therefore keep
most of a word's likeness. The kernel is taken to the power ``SHARPNESS``, which
keeps it a kernel and lets weak resemblance fade.

A text is seen through landmarks, short word beginnings (Nyström's method). It
has two values for each: the likeness of its most similar word, and how densely
similar words occur, since some insults are ordinary words heaped up. A linear
machine is trained on these values, its margins are mapped to probabilities, and
both are applied to every word of every text.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .storage import in_parts

LANDMARKS = 96
EXAMPLES = 3000  # labelled texts of each class used for training, at most
THRESHOLD = 0.3
SHARPNESS = 4
SPARSE = 300  # a beginning counts for a text that has it at least once in so many words
PENALTY = 10.0

DECAY = 0.5  # per letter skipped
_GAPS = [(1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (3, 4)]  # places of the 2nd and 3rd letter after the 1st
_SLICE = 1 << 20

# letters a-z are 1 to 26, look-alike digits and signs count as letters, other signs are 0,
# white space is 27 and marks the beginning of a word, bytes of other letters share 28 to 63
_START = 27
_CODES = np.zeros(256, np.int32)
_CODES[97:123] = _CODES[65:91] = np.arange(1, 27)
for _sign, _letter in zip(b"013457@$!", b"oieastasi"):
    _CODES[_sign] = _letter - 96
_CODES[[9, 10, 11, 12, 13, 32]] = _START
_CODES[128:] = 28 + np.arange(128) % 36


def _subsequences(text: bytes) -> dict[int, float]:
    """Weight of each three-letter subsequence of a short string that begins a word."""
    codes, found = _CODES[np.frombuffer(b" " + text, np.uint8)].tolist(), defaultdict(float)
    for i, a in enumerate(codes):
        for j, k in _GAPS:
            if i + k < len(codes) and a and codes[i + j] and codes[i + k]:
                found[a << 12 | codes[i + j] << 6 | codes[i + k]] += DECAY ** (k - 2)
    return found


class Landmarks:
    """The kernel between any text and a fixed list of short strings."""

    def __init__(self, strings: list[str]):
        weights = [_subsequences(s.encode()) for s in strings]
        self.strings = strings
        self.norms = np.array([sum(w * w for w in x.values()) for x in weights])
        entries = sorted((code, i, w / self.norms[i]) for i, x in enumerate(weights) for code, w in x.items())
        codes = np.array([e[0] for e in entries], np.int64)
        self.first = np.searchsorted(codes, np.arange(1 << 18)).astype(np.int32)
        self.count = np.bincount(codes, minlength=1 << 18).astype(np.int32)
        self.known = self.count > 0
        self.owner = np.array([e[1] for e in entries], np.int64)
        self.weight = np.array([e[2] for e in entries])

    def gram(self) -> np.ndarray:
        """The kernel among the landmarks."""
        return np.stack([self.values(s.encode())[:len(self.strings)] for s in self.strings])

    def values(self, text: bytes) -> np.ndarray:
        """The text's most similar word for each landmark, from 0 to 1, then the density of similar words."""
        best, total, words, at = np.zeros(len(self.strings)), np.zeros(len(self.strings)), 0, 0
        while True:
            end = text.find(b" ", at + _SLICE)
            part = text[at:] if end < 0 else text[at:end]
            likeness, owner, n = self._slice(b" " + part)
            np.maximum.at(best, owner, likeness)
            total += np.bincount(owner, likeness ** (2 * SHARPNESS), len(total))
            words += n
            if end < 0:
                return np.concatenate([best ** SHARPNESS, np.minimum(1, 60 * total / (60 + words))])
            at = end

    def _slice(self, text: bytes) -> tuple[np.ndarray, np.ndarray, int]:
        """Likeness and landmark of each pair of a word and a landmark that have something in common; the number of words."""
        codes = _CODES[np.frombuffer(text, np.uint8)]
        white = codes == _START
        single = np.zeros(len(codes), bool)  # letters set apart by spaces are one word
        single[2:] = white[2:] & white[:-2] & ~white[1:-1]
        word = np.cumsum(white & ~single)
        keys, weights, high, middle = [], [], codes << 12, codes << 6
        for j, k in _GAPS:
            n = len(codes) - k
            if n <= 0:
                continue
            code = high[:n] | middle[j:j + n] | codes[k:]
            hits = np.flatnonzero(self.known[code])
            hits = hits[word[hits] == word[hits + k]]
            code = code[hits]
            times = self.count[code]
            entry = np.repeat(self.first[code] - np.cumsum(times) + times, times) + np.arange(times.sum())
            keys.append(np.repeat(word[hits], times) * len(self.strings) + self.owner[entry])
            weights.append(self.weight[entry] * DECAY ** (k - 2))
        if not keys:
            return np.zeros(0), np.zeros(0, np.int64), 0
        keys, place = np.unique(np.concatenate(keys), return_inverse=True)
        likeness = np.minimum(1, np.bincount(place, np.concatenate(weights), len(keys)))
        return likeness, keys % len(self.strings), int(word[-1])


def _beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Beginnings of words: the clean texts that have them, and each toxic text with the words around."""
    for batch in batches:
        clean, toxic = Counter(), defaultdict(dict)
        for doc, text, label in zip(*(column.to_pylist() for column in batch.columns)):
            words = ["", *("".join(filter(str.isalpha, w)) for w in text.lower().split()), ""]
            times = Counter(w[:n] for w in words for n in range(4, min(len(w), 8) + 1))
            dense = {start for start, n in times.items() if n * SPARSE >= len(words)}
            if label:
                for before, word, after in zip(words, words[1:], words[2:]):
                    for start in dense.intersection(word[:n] for n in range(4, min(len(word), 8) + 1)):
                        toxic[start].setdefault(doc, zlib.crc32(f"{before} {after}".encode()))
            else:
                clean.update(dense)
        starts = list(toxic.keys() | clean.keys())
        seen = [[{"around": around, "doc": doc} for doc, around in toxic.get(s, {}).items()] for s in starts]
        yield pa.RecordBatch.from_arrays(
            [pa.array(starts, pa.string()), pa.array([clean[s] for s in starts], pa.int64()),
             pa.array(seen, pa.list_(pa.struct([("around", pa.int64()), ("doc", pa.int64())])))], ["start", "clean", "toxic"])


def choose_landmarks(examples: DataFrame, n: int = LANDMARKS) -> list[str]:
    """Word beginnings of toxic examples that clean ones lack, each chosen for the examples that the others leave out.

    Copies of one text count once: a beginning is worth the different
    surroundings it occurs in.
    """
    found = examples.select("id", "text", "toxic").mapInArrow(
        _beginnings, "start string, clean bigint, toxic array<struct<around: bigint, doc: bigint>>")
    found = found.groupBy("start").agg(F.sum("clean").alias("clean"), F.flatten(F.collect_list("toxic")).alias("toxic"))
    found = found.withColumn("places", F.size(F.array_distinct("toxic.around")))
    sizes = examples.groupBy("toxic").count().collect()
    toxic, clean = (sum(r["count"] for r in sizes if r["toxic"] == label) for label in (True, False))
    rarer = F.col("places") * clean > 8 * F.col("clean") * toxic
    often = found.where(rarer & (F.col("places") >= max(2, toxic // 100))).orderBy(F.desc("places"), F.desc(F.length("start")), "start")
    rows = [(r["start"], list({x["around"]: x["doc"] for x in r["toxic"]}.values())) for r in often.limit(50 * n).collect()]
    chosen, covered = [], Counter()
    while rows and len(chosen) < n:
        gains = [sum(0.5 ** covered[d] for d in docs) for _, docs in rows]
        best = max(range(len(rows)), key=lambda i: (gains[i], len(rows[i][0])))
        if gains[best] < 0.5:
            break
        start, docs = rows[best]
        chosen.append(start)
        covered.update(docs)
        rows = [r for r in rows if not (r[0].startswith(start) or start.startswith(r[0]))]
    return chosen


def _machine(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights and bias of a linear machine with squared hinge loss, both classes counting the same."""
    x, sign = np.column_stack([x, np.ones(len(x))]), np.where(y, 1.0, -1.0)
    cost = PENALTY * np.where(y, 1 / max(1, y.sum()), 1 / max(1, (~y).sum()))
    w, ridge = np.zeros(x.shape[1]), np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    for _ in range(50):  # Newton steps on the examples within the margin
        inside = sign * (x @ w) < 1
        a = x[inside] * cost[inside, None]
        new = np.linalg.solve(ridge + a.T @ x[inside], a.T @ sign[inside])
        if np.allclose(new, w, atol=1e-9):
            break
        w = new
    return w


def _sigmoid(margin: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Platt's scaling: slope and shift that map margins to probabilities."""
    x, w = np.column_stack([margin, np.ones(len(margin))]), np.array([1.0, 0.0])
    goal = np.where(y, (y.sum() + 1) / (y.sum() + 2), 1 / ((~y).sum() + 2))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w + np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (goal - p) - 1e-3 * w)
        w = np.clip(w, -50, 50)
    return float(w[0]), float(w[1])


def _values(landmarks: Landmarks):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [landmarks.values(t.encode()).tolist() for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(values, pa.list_(pa.float64())), batch.column(1)], ["values", "toxic"])
    return run


class ToxicityModel:
    """Landmarks with the weights of a trained machine."""

    def __init__(self, landmarks: list[str], weights: np.ndarray, bias: float, slope: float, shift: float):
        self.landmarks, self.weights, self.bias, self.slope, self.shift = landmarks, weights, bias, slope, shift

    def score(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """(``id_col``, score) for every row: how likely the text is toxic, from 0 to 1; null texts count as empty."""
        rows = docs.select(F.col(text_col), F.col(id_col).cast("bigint").alias(id_col))
        return rows.mapInArrow(self._scorer(0, [1]), f"`{id_col}` bigint, score double")

    def below(self, docs: DataFrame, threshold: float, text_col: str = "text") -> DataFrame:
        """The rows of ``docs`` that score less than ``threshold``, with all their columns and in one pass."""
        place, columns = docs.columns.index(text_col), docs.columns
        scored = docs.toDF(*[f"c{i}" for i in range(len(columns))])  # no name can clash with the score
        schema = T.StructType([*scored.schema.fields, T.StructField("score", T.DoubleType())])
        scored = scored.mapInArrow(self._scorer(place, list(range(len(columns)))), schema)
        return scored.where(F.col("score") < threshold).drop("score").toDF(*columns)

    def _scorer(self, text: int, passed: list[int]):
        """Returns the columns at the places ``passed`` and the score of the text in column ``text``."""
        landmarks, model = Landmarks(self.landmarks), self

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in in_parts(batches):
                margins = np.array([landmarks.values((t.as_py() or "").encode()) @ model.weights for t in batch.column(text)]) + model.bias
                scores = 1 / (1 + np.exp(-np.clip(model.slope * margins + model.shift, -30, 30)))
                yield pa.RecordBatch.from_arrays([*[batch.column(i) for i in passed], pa.array(scores, pa.float64())],
                                                 [*[batch.schema.names[i] for i in passed], "score"])

        return run


def _chosen(rows: DataFrame, most: int) -> DataFrame:
    """Ids of at most ``most`` rows of each class, by a hash of their ids."""
    order = F.xxhash64("id")
    return rows.where("toxic").select("id").orderBy(order, "id").limit(most).unionByName(
        rows.where("not toxic").select("id").orderBy(order, "id").limit(most)).distinct()


def train(labelled: DataFrame, most: int = EXAMPLES) -> ToxicityModel:
    """Fit a model to rows of (id, text, toxic).

    Uses at most ``most`` different texts of each class, chosen by a hash of
    their ids. Without toxic examples every text scores close to 0.
    """
    rows = labelled.where("text is not null and toxic is not null").select(F.col("id").cast("bigint"), "text", F.col("toxic") == 1)
    rows = rows.toDF("id", "text", "toxic")
    examples = rows.join(_chosen(rows, most), "id").cache()
    strings = choose_landmarks(examples)
    if not strings:
        examples.unpersist()
        return ToxicityModel([], np.zeros(0), -5.0, 1.0, 0.0)
    landmarks = Landmarks(strings)
    data = examples.select("text", "toxic").mapInArrow(_values(landmarks), "values array<double>, toxic boolean").collect()
    examples.unpersist()
    values, toxic = np.array([r["values"] for r in data]), np.array([r["toxic"] for r in data])
    size, turn = np.linalg.eigh((landmarks.gram() + landmarks.gram().T) / 2 + 0.1 * np.eye(len(strings)))
    whiten = np.kron(np.eye(2), turn / np.sqrt(np.maximum(size, 0.1)) @ turn.T)
    w = _machine(values @ whiten, toxic)
    weights = whiten @ w[:-1]
    return ToxicityModel(strings, weights, float(w[-1]), *_sigmoid(values @ weights + w[-1], toxic))


def held_out(id_col: str = "doc_id") -> F.Column:
    """The quarter of the ids whose labels are never learnt from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def train_on_tables(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """A model of the labelled ``documents`` that are not held out."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out()).select("doc_id", "toxic")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    known = docs.where("text is not null").select("doc_id").join(labels, "doc_id")
    chosen = _chosen(known.select(F.col("doc_id").cast("bigint").alias("id"), (F.col("toxic") == 1).alias("toxic")), EXAMPLES)
    # at most twice EXAMPLES ids: only their texts are moved to the labels
    few = docs.join(F.broadcast(chosen.withColumnRenamed("id", "doc_id")), "doc_id")
    return train(few.join(labels, "doc_id").withColumnRenamed("doc_id", "id"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document: (doc_id, held_out, score, predicted)."""
    scored = train_on_tables(spark, data_dir).score(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
