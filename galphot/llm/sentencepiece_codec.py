"""SentencePiece encoding and decoding in NumPy batches.

A text is cut where a word starts (at its spaces), and each distinct word of a batch
is encoded once. Words of equal length advance together, as rows of a matrix: prefix
hashes give the hash of any substring, which is looked up among the sorted hashes of
the vocabulary's pieces.

* Unigram models: a Viterbi pass over the end positions. At each, the maximum over
  the possible last pieces is taken for all words at once and stored with its
  backpointer.
* BPE models: the score of every neighbouring pair is kept, and each step merges the
  best pair of every word (the leftmost of equals) at once. Viterbi would give other
  pieces here, as the scores of such a model are ranks of merges.

Characters outside the vocabulary become byte pieces, or the unknown piece if the
model has none. Supported are models with the identity normaliser and a piece for a
word's leading space.

Defined results: a NULL or empty text has no tokens and decodes to ''. Decoding gives
back the text exactly, except that U+2581 becomes a space and that characters without
a piece are lost in a model without byte pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galphot.llm import texthash as H
from galphot.session import ship_package

SPACE = 0x2581
UNIGRAM, BPE = 1, 2
CHUNK_CHARS = 1 << 20
#: Words remembered between batches; beyond it, the memory is emptied.
MAX_REMEMBERED = 500_000


@dataclass
class Model:
    """What encoding and decoding need of a model file."""

    kind: int
    keys: np.ndarray  # sorted hashes of the pieces
    ids: np.ndarray  # their ids and scores, in the same order
    scores: np.ndarray
    longest: int
    pieces: list[bytes]  # what each id decodes to
    byte_ids: np.ndarray | None
    unknown: int
    crossing: bool  # some piece runs over the start of a word


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)


def char_codes(chars: np.ndarray) -> np.ndarray:
    return H.mix64(chars.astype(np.uint64) + np.uint64(1))


def load_model(path: str) -> Model:
    """Read a .model file on the driver."""
    from sentencepiece import sentencepiece_model_pb2

    with open(path, "rb") as f:
        return parse_model(sentencepiece_model_pb2.ModelProto.FromString(f.read()))


def parse_model(proto) -> Model:
    spec = proto.normalizer_spec
    if spec.precompiled_charsmap or spec.remove_extra_whitespaces or not spec.add_dummy_prefix or proto.trainer_spec.model_type not in (UNIGRAM, BPE):
        raise ValueError("only unigram and BPE models with the identity normaliser and a leading space are supported")
    normal, unknown, special, byte = 1, 2, 3, 6
    pieces, known, byte_ids, unk = [], [], np.zeros(256, np.int32), 0
    for i, p in enumerate(proto.pieces):
        if p.type == byte:
            value = int(p.piece[3:-1], 16)
            byte_ids[value] = i
            pieces.append(bytes([value]))
        elif p.type in (unknown, special):
            unk = i if p.type == unknown else unk
            pieces.append(b" \xe2\x81\x87 " if p.type == unknown else b"")
        elif p.type == normal:
            known.append((i, p.piece, p.score))
            pieces.append(p.piece.replace(chr(SPACE), " ").encode())
        else:
            raise ValueError(f"piece {i} is of a kind that is not supported")
    chars = [code_points(text) for _, text, _ in known]
    ends = np.cumsum([len(c) for c in chars])
    keys = H.span_hashes(char_codes(np.concatenate(chars)), ends - [len(c) for c in chars], ends)
    order = np.argsort(keys)
    return Model(
        proto.trainer_spec.model_type, keys[order], np.array([i for i, _, _ in known], np.int32)[order],
        np.array([s for _, _, s in known], np.float64)[order], max(map(len, chars)), pieces,
        byte_ids if proto.trainer_spec.byte_fallback else None, unk,
        any(chr(SPACE) in text.lstrip(chr(SPACE)) for _, text, _ in known))


class Words:
    """Words of equal length, one per row."""

    def __init__(self, model: Model, chars: np.ndarray) -> None:
        n, self.length = chars.shape
        self.model, self.chars = model, chars
        self.sums = np.zeros((n, self.length + 1), np.uint64)
        np.cumsum(char_codes(chars) * H.powers(H.BASE, self.length), axis=1, out=self.sums[:, 1:], dtype=np.uint64)
        self.back = H.powers(H.INVERSE, self.length + 1)

    def look_up(self, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Score (-inf: none) and id of the pieces equal to chars[row, start:end]."""
        m = self.model
        key = H.mix64((self.sums[rows, ends] - self.sums[rows, starts]) * self.back[starts])
        at = np.minimum(np.searchsorted(m.keys, key), len(m.keys) - 1)
        found = m.keys[at] == key
        return np.where(found, m.scores[at], -np.inf), np.where(found, m.ids[at], -1)


def _viterbi(words: Words) -> np.ndarray:
    """starts[row, end]: where the last piece of the best way to reach `end` starts."""
    n, length = len(words.chars), words.length
    rows = np.arange(n)
    unknown = words.model.scores.min() - 10
    best = np.full((n, length + 1), -np.inf)
    best[:, 0] = 0
    back = np.zeros((n, length + 1), np.int64)
    for end in range(1, length + 1):
        for start in range(max(0, end - words.model.longest), end):
            score, _ = words.look_up(rows, np.full(n, start), np.full(n, end))
            if start == end - 1:
                score = np.where(np.isinf(score), unknown, score)
            score = score + best[:, start]
            better = score > best[:, end]
            best[better, end] = score[better]
            back[better, end] = start
    is_start = np.zeros((n, length), bool)
    at = np.full(n, length)
    while (at > 0).any():
        live = rows[at > 0]
        at[live] = back[live, at[live]]
        is_start[live, at[live]] = True
    return is_start


def _merges(words: Words) -> np.ndarray:
    """Where pieces start after merging the best pair of each word until none is left."""
    n, length = len(words.chars), words.length
    is_start = np.ones((n, length), bool)
    after = np.tile(np.arange(1, length + 1), (n, 1))  # where the symbol at a place ends
    before = np.tile(np.arange(-1, length - 1), (n, 1))  # where the symbol before it starts
    pair = np.full((n, length), -np.inf)
    if length > 1:
        rows, at = np.repeat(np.arange(n), length - 1), np.tile(np.arange(length - 1), n)
        pair[:, :-1] = words.look_up(rows, at, at + 2)[0].reshape(n, length - 1)
    rows = np.arange(n)
    while len(rows):
        at = pair[rows].argmax(axis=1) if len(rows) < n else pair.argmax(axis=1)
        live = pair[rows, at] > -np.inf
        rows, at = rows[live], at[live]
        gone = after[rows, at]
        end = after[rows, gone]
        is_start[rows, gone] = False
        pair[rows, gone] = -np.inf
        after[rows, at] = end
        more = end < length
        before[rows[more], end[more]] = at[more]
        pair[rows, at] = -np.inf
        pair[rows[more], at[more]] = words.look_up(rows[more], at[more], after[rows[more], end[more]])[0]
        left = before[rows, at]
        some = left >= 0
        pair[rows[some], left[some]] = words.look_up(rows[some], left[some], end[some])[0]
    return is_start


def encode_words(model: Model, words: list[np.ndarray]) -> list[np.ndarray]:
    """The ids of each word (an array of code points)."""
    out: list[np.ndarray] = [np.zeros(0, np.int32)] * len(words)
    lengths = np.array([len(w) for w in words])
    for length in np.unique(lengths[lengths > 0]):
        members = np.flatnonzero(lengths == length)
        batch = Words(model, np.stack([words[i] for i in members]))
        rows, starts = np.nonzero((_merges if model.kind == BPE else _viterbi)(batch))
        ends = np.append(starts[1:], length)
        ends[np.append(rows[1:] != rows[:-1], True)] = length
        ids = batch.look_up(rows, starts, ends)[1].astype(np.int32)
        cuts = np.searchsorted(rows, np.arange(len(members) + 1)).tolist()
        for i, a, b in zip(members.tolist(), cuts, cuts[1:]):
            out[i] = ids[a:b].copy()
        for k in np.unique(rows[ids < 0]):
            part = slice(cuts[k], cuts[k + 1])
            out[members[k]] = _spell(model, ids[part], words[members[k]], starts[part]).astype(np.int32)
    return out


def _spell(model: Model, ids: np.ndarray, chars: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Characters without a piece, by their bytes or as one unknown piece for a run of them."""
    parts = []
    for i, at in zip(ids, starts):
        if i >= 0:
            parts.append([i])
        elif model.byte_ids is not None:
            parts.append(model.byte_ids[list(chr(chars[at]).encode("utf-8", "replace"))])
        elif not parts or parts[-1][-1] != model.unknown:
            parts.append([model.unknown])
    return np.concatenate(parts)


class Encoder:
    """Encodes texts, remembering words it has met."""

    def __init__(self, model: Model) -> None:
        self.model = model
        self.known: dict[int, np.ndarray] = {}

    def encode(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(ids of several texts in a row, where each text starts and the end), in turn."""
        held, size = [], 0
        for text in texts:
            chars = code_points(chr(SPACE) + text.replace(" ", chr(SPACE))) if text else np.zeros(0, np.uint32)
            if size and size + len(chars) > CHUNK_CHARS:
                yield self._chunk(held)
                held, size = [], 0
            held.append(chars)
            size += len(chars)
        if held:
            yield self._chunk(held)

    def _chunk(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        offsets = np.cumsum([0] + [len(t) for t in texts])
        chars = np.concatenate(texts)
        if not len(chars):
            return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        starting = np.zeros(len(chars), bool)
        if not self.model.crossing:
            space = chars == SPACE
            starting[1:] = space[1:] & ~space[:-1]
        starting[offsets[:-1][offsets[:-1] < len(chars)]] = True
        starts = np.flatnonzero(starting)
        ends = np.append(starts[1:], len(chars))
        keys, one, which = np.unique(H.span_hashes(char_codes(chars), starts, ends), return_index=True, return_inverse=True)
        names = keys.tolist()
        if len(self.known) > MAX_REMEMBERED:
            self.known.clear()
        new = [k for k, name in enumerate(names) if name not in self.known]
        self.known.update(zip((names[k] for k in new), encode_words(self.model, [chars[starts[one[k]]:ends[one[k]]] for k in new])))
        found = [self.known[name] for name in names]
        sizes = np.array([len(f) for f in found])
        pool, at = np.concatenate(found), np.concatenate([[0], np.cumsum(sizes)])
        each = sizes[which]
        cut = np.concatenate([[0], np.cumsum(each)])
        ids = pool[np.repeat(at[which] - cut[:-1], each) + np.arange(cut[-1])]
        return ids, cut[np.searchsorted(starts, offsets)]


def decode(model: Model, ids: np.ndarray) -> str:
    """The text of a sequence of ids, without the leading space."""
    pieces = model.pieces
    return b"".join([pieces[i] for i in ids.tolist()]).decode("utf-8", "replace")[1:]


def encode_column(docs: DataFrame, model: Model, text: str = "text", out: str = "token_ids") -> DataFrame:
    """`docs` without its text column, plus `out`: the ids of its text."""
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in batches:
            done = 0
            for ids, cuts in encoder.encode(batch.column("_text").to_pylist()):
                part = batch.slice(done, len(cuts) - 1)
                done += len(cuts) - 1
                tokens = pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([part.column(i) for i in range(len(kept))] + [tokens], kept + [out])

    kept = [c for c in docs.columns if c not in (text, out)]
    rows = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(text).cast("string").alias("_text"))
    return rows.mapInArrow(apply, rows.drop("_text").withColumn(out, F.lit(None).cast("array<int>")).schema)


def decode_column(docs: DataFrame, model: Model, ids: str = "token_ids", out: str = "text") -> DataFrame:
    """`docs` with `out`: the text of its ids."""
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(kept.index(ids))
            values, offsets = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
            texts = [decode(shared.value, values[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + [pa.array(texts, pa.string())], kept + [out])

    kept = [c for c in docs.columns if c != out]
    rows = docs.select(*[F.col(f"`{c}`") for c in kept])
    return rows.mapInArrow(apply, rows.withColumn(out, F.lit("")).schema)
