"""SentencePiece BPE encoding with seeded merge dropout, and lossless decoding.

A text is cut into words with the spaces before them. Within a word the best
merge of two neighbouring pieces is made again and again. With dropout each
merge whose turn comes is skipped or not by a hash of the seed, the text's id, the
word's place in the text and the turn. So one word gets various segmentations
within a corpus, and the same seed gives the same pieces on any machine. All of
them decode to the same text. Without dropout the pieces are SentencePiece's own.
"""

from __future__ import annotations

import os
import re
import sys
import zlib
from collections.abc import Iterator
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import once_per_worker
from .words import mix

MODEL = "piece_bpe_32k.model"
DROPOUT = 0.1
REMEMBERED = 400_000
_SPACE = "▁"  # how pieces show a space
_WORDS = re.compile(" *[^ ]+| +")
_CELLS = 1 << 17  # letters merged at a time
_TOGETHER = 50_000  # words after which texts are encoded
_NONE = np.iinfo(np.int64).max
_TURNS = 64  # turns whose skips are told apart to remember a segmentation
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Pieces(dict):
    """Ids of words under one model, seed and dropout, as little-endian 32-bit numbers.

    Held by word where no merge is skipped, else by word and the turns that are.
    """

    def __init__(self, path: str, seed: int, dropout: float):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.size = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(self.size)]
        plain = {n: i for i, n in enumerate(names) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
        self.bytes = {int(n[3:5], 16): i for i, n in enumerate(names) if model.is_byte(i)}
        self.letters = -2 - np.arange(sys.maxunicode + 1)  # by code point
        for n, i in plain.items():
            if len(n) == 1:  # a letter that looks like the sign for a space is spelled in bytes
                self.letters[ord(" " if n == _SPACE else n)] = i
        self.letters[ord(_SPACE)] = -2 - ord(_SPACE)
        pairs = sorted((plain[n[:k]] * self.size + plain[n[k:]], i) for n, i in plain.items() for k in range(1, len(n))
                       if n[:k] in plain and n[k:] in plain)
        self.pairs = np.array([p for p, _ in pairs])
        self.merged = np.array([i for _, i in pairs])
        order = np.argsort([-model.get_score(i) for i in range(self.size)], kind="stable")
        self.rank = np.empty(self.size, np.int64)
        self.rank[order] = np.arange(self.size)
        back = {i: bytes([b]) for b, i in self.bytes.items()}
        self.text = [back.get(i, n.replace(_SPACE, " ").encode() if n in plain else b"") for i, n in enumerate(names)]
        self.seed, self.limit = np.uint64(seed), np.uint64(min(int(dropout * 2**64), 2**64 - 1))

    def split(self, texts: list[list[str]], ids: list[int]) -> list[bytes]:
        """Ids of texts given as words, each text with its own id."""
        words, sizes = list(chain.from_iterable(texts)), np.array([len(t) for t in texts])
        if len(self) > REMEMBERED:
            self.clear()
        keys = np.zeros(len(words), np.uint64)
        if self.limit and words:
            own = mix(np.array(ids, np.int64).astype(np.uint64) * _STEP + self.seed)
            place = np.arange(len(words)) - np.repeat(sizes.cumsum() - sizes, sizes)
            keys = mix(np.repeat(own, sizes) + place.astype(np.uint64) * _STEP)
            names = self._names(words, keys)
        else:
            names = words
        new = {name: at for at, name in enumerate(names) if name not in self}
        self._learn(list(new), keys[list(new.values())])
        found = map(self.__getitem__, names)
        joined = [b"".join(islice(found, size)) for size in sizes.tolist()]
        for name in new:
            if type(name) is tuple and len(name) == 3:  # of one place only
                del self[name]
        return joined

    def _skips(self, keys: np.ndarray, turn: int) -> np.ndarray:
        """Whether the merge whose turn it is is skipped, for words with these keys."""
        return mix(keys + np.uint64((turn + 1) * int(_STEP) % 2**64)) < self.limit

    def _names(self, words: list[str], keys: np.ndarray) -> list:
        """What the segmentation of each word is held by."""
        turns = np.fromiter(map(len, words), np.int64, len(words)) - 1  # at most: one for each merge and skip
        skipped, rows = np.zeros(len(words), np.uint64), np.flatnonzero(turns > 0)
        for turn in range(_TURNS):
            hit = rows[self._skips(keys[rows], turn)]
            skipped[hit] |= np.uint64(1 << turn)
            turns[hit] += 1
            rows = rows[turns[rows] > turn + 1]
            if not len(rows):
                break
        names = list(words)
        varied = np.flatnonzero(skipped)
        for at, skips in zip(varied.tolist(), skipped[varied].tolist()):
            names[at] = (words[at], skips)
        for at in rows.tolist():  # too long to be told apart
            names[at] = (words[at], 0, at)
        return names

    def _learn(self, names: list, keys: np.ndarray) -> None:
        """Encode what is not yet known."""
        words = [n if type(n) is str else n[0] for n in names]
        sizes = np.array([len(w) for w in words], np.int64)
        order = np.argsort(sizes, kind="stable")
        start = 0
        while start < len(order):
            end = start + 1
            while end < len(order) and (end - start + 1) * sizes[order[end]] <= _CELLS:
                end += 1
            part = order[start:end].tolist()
            self._encode([names[i] for i in part], [words[i] for i in part], keys[part])
            start = end

    def _price(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of the merge of neighbouring pieces (``_NONE``: not possible), and the piece it makes."""
        pair = np.where((left >= 0) & (right >= 0), left * self.size + right, -1)
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        into = self.merged[at]
        return np.where(self.pairs[at] == pair, self.rank[into], _NONE), into

    def _encode(self, names: list, words: list[str], keys: np.ndarray) -> None:
        """Merge within all words at once, one merge a word and turn; a turn prices only the pairs that it changes."""
        size = len(words[-1])
        places = np.arange(size + 1)
        cells = np.full((len(words), size + 1), -1, np.int64)  # ids; -1 is no piece, lower numbers are unknown letters
        letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        cells[places < np.array([len(w) for w in words])[:, None]] = self.letters[letters]
        varied = np.array([type(n) is tuple for n in names])
        after, before = np.tile(places + 1, (len(words), 1)), np.tile(places - 1, (len(words), 1))
        cost, into = np.full(cells.shape, _NONE), np.zeros(cells.shape, np.int64)
        cost[:, :-1], into[:, :-1] = self._price(cells[:, :-1], cells[:, 1:])
        going = np.arange(len(words))
        for turn in count():
            best = cost[going].argmin(axis=1)
            possible = cost[going, best] < _NONE
            going, best = going[possible], best[possible]
            if not len(going):
                break
            skip = varied[going] & self._skips(keys[going], turn)
            cost[going[skip], best[skip]] = _NONE
            rows, best = going[~skip], best[~skip]
            gone = after[rows, best]
            then = after[rows, gone]
            cells[rows, best], cells[rows, gone], cost[rows, gone] = into[rows, best], -1, _NONE
            after[rows, best], before[rows, then] = then, best
            # before the first piece is place -1, the empty last cell: nothing merges with it
            for left, right in ((best, then), (before[rows, best], best)):
                cost[rows, left], into[rows, left] = self._price(cells[rows, left], cells[rows, right])
        held = cells != -1
        ids, ends = cells[held].astype("<u4").tobytes(), 4 * held.sum(axis=1).cumsum()
        for name, start, end in zip(names, [0, *ends.tolist()], ends.tolist()):
            self[name] = ids[start:end]
        for row in np.flatnonzero((cells < -1).any(axis=1)):
            self[names[row]] = self._ids(cells[row])

    def _ids(self, cells: np.ndarray) -> bytes:
        ids = []
        for c in cells.tolist():
            if c >= 0:
                ids.append(c)
            elif c < -1:
                ids += [self.bytes[b] for b in chr(-2 - c).encode()]
        return np.array(ids, "<u4").tobytes()


def encode(texts: list[str | None], pieces: Pieces, ids: list[int | None] | None = None) -> list[bytes]:
    """Piece ids of whole texts, 4 bytes each; a null or empty text has none.

    Which merges are skipped follows each text's number in ``ids``, by default its place in the list.
    """
    own = range(len(texts)) if ids is None else [-1 if i is None else i for i in ids]
    found, waiting, size = [], [], 0
    for n, text in enumerate(texts, 1):
        waiting.append(_WORDS.findall(" " + text) if text else [])  # texts begin as if after a space
        size += len(waiting[-1])
        if size >= _TOGETHER or n == len(texts):
            found += pieces.split(waiting, own[n - len(waiting):n])
            waiting, size = [], 0
    return found


def decode(ids: bytes, pieces: Pieces) -> str:
    """The text that the ids were made from."""
    return b"".join(map(pieces.text.__getitem__, np.frombuffer(ids, "<u4").tolist()))[1:].decode()


def _run(path: str, seed: int, dropout: float, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = once_per_worker(f"pieces of {path} {seed} {dropout}", lambda: Pieces(path, seed, dropout))
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = part.column(1).to_pylist()
                ids = encode(texts, pieces, part.column(0).to_pylist())
                same = [decode(i, pieces) == (t or "") for i, t in zip(ids, texts)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array([zlib.crc32(i) for i in ids], pa.int64()),
                     pa.array(same), pa.array(ids if with_ids else [None] * len(ids), pa.binary())],
                    ["id", "n_pieces", "ids_crc32", "lossless", "ids"])
    return run


def encode_table(docs: DataFrame, model: str | None = None, seed: int = 0, dropout: float = DROPOUT, id_col: str = "doc_id",
                 text_col: str = "text", with_ids: bool = True) -> DataFrame:
    """(``id_col``, n_pieces, ids_crc32, lossless, ids) for every row.

    ``lossless`` says that decoding the ids gave the text again. The model
    defaults to the one in ``TOKENIZER_DIR``. A null text counts as empty.
    """
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    fields = "id bigint, n_pieces bigint, ids_crc32 bigint, lossless boolean, ids binary"
    return rows.mapInArrow(_run(path, seed, dropout, with_ids), fields).withColumnRenamed("id", id_col)


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the ``documents`` table with dropout and check that it decodes."""
    return encode_table(spark.read.parquet(f"{data_dir}/documents.parquet"), with_ids=False).drop("ids")
