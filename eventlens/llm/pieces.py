"""SentencePiece encoding and decoding with merges done for many words at once.

A byte-pair model joins the neighbouring symbols whose piece ranks first, the
leftmost among equals, until no pair is left. No piece holds a space after
another character, so words merge independently: all distinct words of a batch
lie in one flat array, every round finds each word's best pair by a segmented
minimum, joins it, and drops the words that have no pair left.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.common import slices

SPACE = "▁"
_NONE = np.iinfo(np.int32).max
_POINTS = 0x110000
_WORDS_HELD = 200_000
_LONG = 400


class PieceModel:
    """The tables of a byte-pair model with byte fallback: single characters, mergeable pairs, and bytes of pieces."""

    def __init__(self, data: bytes):
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        model.ParseFromString(data)
        norm, trainer, pieces = model.normalizer_spec, model.trainer_spec, model.pieces
        kinds = {p.type for p in pieces}
        if (trainer.model_type != 2 or not trainer.byte_fallback or trainer.treat_whitespace_as_suffix
                or norm.precompiled_charsmap or norm.remove_extra_whitespaces or not norm.add_dummy_prefix
                or not kinds <= {1, 2, 3, 6}):
            raise ValueError("only byte-pair models with byte fallback and no normalisation are supported")
        normal = {p.piece: i for i, p in enumerate(pieces) if p.type == 1}
        if any(SPACE in piece.lstrip(SPACE) for piece in normal):
            raise ValueError("pieces across words are not supported")
        self.size = len(pieces)
        #: A symbol is a piece's number, or for a character without a piece the model's size plus its code point.
        self.symbol = np.arange(_POINTS, dtype=np.int64) + self.size
        for piece, number in normal.items():
            if len(piece) == 1:
                self.symbol[ord(piece)] = number
        self.symbol[ord(" ")] = self.symbol[ord(SPACE)]
        self.byte_ids = np.zeros(256, np.int32)
        texts = []
        for number, p in enumerate(pieces):
            if p.type == 6:
                self.byte_ids[int(p.piece[3:5], 16)] = number
            texts.append(bytes([int(p.piece[3:5], 16)]) if p.type == 6 else trainer.unk_surface.encode() if p.type == 2
                         else b"" if p.type == 3 else p.piece.replace(SPACE, " ").encode())
        self.piece_bytes = np.frombuffer(b"".join(texts), np.uint8)
        self.piece_sizes = np.array([len(t) for t in texts])
        self.piece_starts = np.cumsum(self.piece_sizes) - self.piece_sizes

        ranks = {s: r for r, s in enumerate(sorted({-pieces[i].score for i in normal.values()}))}
        pairs = {}
        for piece, number in normal.items():
            for cut in range(1, len(piece)):
                left, right = (normal.get(x, self.symbol[ord(x)] if len(x) == 1 else None)
                               for x in (piece[:cut], piece[cut:]))
                if left is not None and right is not None:
                    pairs[int(left) * (self.size + _POINTS) + int(right)] = ranks[-pieces[number].score], number
        self.keys = np.array(sorted(pairs), np.int64)
        self.ranks, self.joined = np.array([pairs[k] for k in self.keys.tolist()], np.int32).T.copy()
        #: A line break that no longer piece holds stands alone.
        alone = not any("\n" in piece and len(piece) > 1 for piece in normal)
        self.word = re.compile(rf"[ {SPACE}]*[^ {SPACE}\n]+|\n|[ {SPACE}]+" if alone
                               else rf"[ {SPACE}]*[^ {SPACE}]+|[ {SPACE}]+")

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and joined piece of each pair of symbols; pairs without a piece rank last."""
        key = left * (self.size + _POINTS) + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], _NONE), self.joined[at]

    def merge(self, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The final symbols of words that lie one after the other, and how many each word has."""
        word, done, of = np.arange(len(sizes)), [], []
        ends = np.cumsum(sizes)
        rank, joined = np.full(len(symbols), _NONE, np.int32), np.zeros(len(symbols), np.int32)
        rank[:-1], joined[:-1] = self.look_up(symbols[:-1], symbols[1:])
        rank[ends - 1] = _NONE
        while len(word):
            best = np.minimum.reduceat(rank, ends - sizes)
            if (best == _NONE).any():
                still = np.repeat(best < _NONE, sizes)
                done.append(symbols[~still])
                of.append(np.repeat(word[best == _NONE], sizes[best == _NONE]))
                symbols, rank, joined = symbols[still], rank[still], joined[still]
                word, sizes, best = word[best < _NONE], sizes[best < _NONE], best[best < _NONE]
                if not len(word):
                    break
                ends = np.cumsum(sizes)
            place = np.flatnonzero(rank == np.repeat(best, sizes))
            owner = np.searchsorted(ends, place, "right")
            first = np.ones(len(place), bool)
            first[1:] = owner[1:] != owner[:-1]
            place = place[first]  # one for each word, in order
            symbols[place] = joined[place]
            rank[place] = rank[place + 1]  # stays last if the word ends here
            keep = np.ones(len(symbols), bool)
            keep[place + 1] = False
            symbols, rank, joined = symbols[keep], rank[keep], joined[keep]
            place -= np.arange(len(place))
            sizes = sizes - 1
            ends = np.cumsum(sizes)
            inner = place[place < ends - 1]
            rank[inner], joined[inner] = self.look_up(symbols[inner], symbols[inner + 1])
            inner = place[place > ends - sizes]
            rank[inner - 1], joined[inner - 1] = self.look_up(symbols[inner - 1], symbols[inner])
        of = np.concatenate(of)
        return np.concatenate(done)[np.argsort(of, kind="stable")], np.bincount(of)

    def merge_long(self, symbols: np.ndarray) -> np.ndarray:
        """The final symbols of one very long word, by a queue of pairs."""
        value, after = symbols.tolist(), list(range(1, len(symbols) + 1))
        before, queue = list(range(-1, len(symbols) - 1)), []
        ranks, joined = (x.tolist() for x in self.look_up(symbols[:-1], symbols[1:]))
        queue = [(r, i, value[i], value[i + 1], j) for i, (r, j) in enumerate(zip(ranks, joined)) if r < _NONE]
        heapq.heapify(queue)
        end = len(value)
        pairs = {}
        while queue:
            _, i, left, right, piece = heapq.heappop(queue)
            j = after[i]
            if value[i] != left or j == end or value[j] != right:
                continue
            value[i], value[j], after[i] = piece, -1, after[j]
            if after[i] < end:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < end:
                    pair = value[a], value[b]
                    if pair not in pairs:
                        r, p = self.look_up(np.array(pair[:1]), np.array(pair[1:]))
                        pairs[pair] = int(r[0]), int(p[0])
                    if pairs[pair][0] < _NONE:
                        heapq.heappush(queue, (pairs[pair][0], a, *pair, pairs[pair][1]))
        return np.array([v for v in value if v >= 0], np.int64)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece numbers of all words, one after the other, and how many each word has."""
        long = {i for i, w in enumerate(words) if len(w) > _LONG}
        text = "".join(w for i, w in enumerate(words) if i not in long) if long else "".join(words)
        flat = self.symbol[np.frombuffer(text.encode("utf-32-le"), np.uint32)]
        symbols, sizes = self.merge(flat, np.array([len(w) for i, w in enumerate(words) if i not in long], np.int64)) \
            if len(flat) else (flat, np.empty(0, np.int64))
        if long:
            short = iter(np.split(symbols, np.cumsum(sizes)[:-1]) if len(sizes) else ())
            each = [self.merge_long(self.symbol[np.frombuffer(w.encode("utf-32-le"), np.uint32)]) if i in long
                    else next(short) for i, w in enumerate(words)]
            symbols, sizes = np.concatenate(each), np.array([len(x) for x in each])
        unknown = np.flatnonzero(symbols >= self.size)
        if len(unknown):
            spelled = [self.byte_ids[list(chr(p).encode())] for p in (symbols[unknown] - self.size).tolist()]
            width = np.ones(len(symbols), np.int64)
            width[unknown] = [len(s) for s in spelled]
            sizes = np.add.reduceat(width, np.cumsum(sizes) - sizes)
            symbols = np.repeat(symbols, width)
            symbols[symbols >= self.size] = np.concatenate(spelled)
        return symbols.astype(np.int32), sizes


class Encoder:
    """Encodes texts; remembers the pieces of up to about ``_WORDS_HELD`` distinct words."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.forget()

    def forget(self) -> None:
        """Starts over with no remembered words."""
        self.number: dict[str, int] = {}
        self.ids, self.sizes = np.empty(0, np.int32), np.empty(0, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece numbers of all texts, one after the other, and how many each text has."""
        if len(self.number) > _WORDS_HELD:
            self.forget()
        lists = [self.model.word.findall(" " + t) if t else [] for t in texts]
        known, number = len(self.number), self.number
        flat = np.fromiter((number.setdefault(w, len(number)) for ws in lists for w in ws), np.int64)
        if len(number) > known:
            ids, sizes = self.model.encode_words(list(number)[known:])
            self.ids, self.sizes = np.concatenate([self.ids, ids]), np.concatenate([self.sizes, sizes])
        starts, sizes = (np.cumsum(self.sizes) - self.sizes)[flat], self.sizes[flat]
        total = np.cumsum(sizes)
        ids = self.ids[np.repeat(starts - total + sizes, sizes) + np.arange(total[-1] if len(total) else 0)]
        upto = np.concatenate([[0], total])[np.concatenate([[0], np.cumsum([len(ws) for ws in lists])]).astype(np.int64)]
        return ids, np.diff(upto)


def decode(model: PieceModel, ids: np.ndarray) -> str:
    """The text of a sequence of piece numbers, without the space that encoding puts in front."""
    sizes = model.piece_sizes[ids]
    places = np.repeat(model.piece_starts[ids] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    text = model.piece_bytes[places].tobytes().decode("utf-8", "replace")
    return text[1:] if text[:1] == " " else text


def read_model(spark: SparkSession, path: str) -> bytes:
    """The bytes of a model file, from a local or a shared folder."""
    if "://" not in path:
        with open(path, "rb") as file:
            return file.read()
    return spark.read.format("binaryFile").load(path).select("content").first()[0]


def encode_texts(docs: DataFrame, model: bytes, text_col: str = "text") -> DataFrame:
    """``docs`` with ``ids``, the piece numbers of every whole text, without begin and end marks.

    A null or empty text has none. Rows and other columns stay; an older
    ``ids`` column is replaced.
    """
    rows, tables = docs.withColumn("ids", F.lit(None).cast("array<int>")), PieceModel(model)

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tables)
        for batch in batches:
            lengths = pc.fill_null(pc.binary_length(batch.column(text_col)), 0).to_pylist()
            for s, e in slices(lengths, 2_000_000):
                part = batch.slice(s, e - s)
                ids, sizes = encoder.encode(part.column(text_col).to_pylist())
                ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                place = part.schema.get_field_index("ids")
                yield part.set_column(place, part.schema.field(place),
                                      pa.ListArray.from_arrays(ends, ids).cast(part.schema.field(place).type))

    return rows.mapInArrow(step, rows.schema)


def decode_ids(rows: DataFrame, model: bytes, ids_col: str = "ids", into: str = "decoded") -> DataFrame:
    """``rows`` with the text of their piece numbers; null and empty lists give an empty text."""
    rows, tables = rows.withColumn(into, F.lit("")), PieceModel(model)

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [decode(tables, ids.values.to_numpy()) if ids.is_valid else "" for ids in batch.column(ids_col)]
            place = batch.schema.get_field_index(into)
            yield batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type))

    return rows.mapInArrow(step, rows.schema)
