"""Encoding to and decoding from the pieces of a merge-type (BPE) SentencePiece vocabulary.

A text is cut before each run of spaces and between letters and other characters; no piece reaches
across such a cut, so equal segments are encoded once per task. Within a segment the adjacent symbol pairs that form a piece are
merged, best score first, then leftmost, until none is left. Short segments take their merges side by side in
arrays; in long ones an agenda holds the pairs in this order. The SentencePiece library encodes every new segment of an
Arrow batch too, and must agree.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from hashlib import sha256
from heapq import heapify, heappop, heappush
from itertools import chain, filterfalse, islice

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import table_path

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
_LETTER, _OTHER = r"[^\W\d_¹²³]", r"(?:[^\w ]|[\d_¹²³])"
#: Spaces with the letters or the other characters after them.
_SEGMENT = re.compile(f" *{_LETTER}+| *{_OTHER}+| +")
_MIXED = re.compile(f"{_LETTER}{_OTHER}|{_OTHER}{_LETTER}|[^{SPACE}]{SPACE}")
#: No piece holds this character, so nothing merges with it.
_GUARD = "\n"
_LONGEST_KEPT = 64
_MOST_KEPT = 200_000
#: Short segments that are merged at a time.
_TOGETHER = 1024
#: Texts that are cut into segments at a time.
_TEXTS = 100


class PieceCodec:
    """Encoder and decoder for one model file's bytes."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.ids, self.scores, self.bytes, self.surface = {}, {}, {}, []
        for i in range(self.library.get_piece_size()):
            piece = self.library.id_to_piece(i)
            if self.library.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
                self.surface.append(bytes([int(piece[3:5], 16)]))
            elif self.library.is_control(i) or self.library.is_unknown(i):
                self.surface.append(b"")
            else:
                self.ids[piece], self.scores[piece] = i, self.library.get_score(i)
                self.surface.append(piece.replace(SPACE, " ").encode())
        if len(self.bytes) != 256:
            raise ValueError("the vocabulary has no byte pieces for characters it lacks")
        if any(_GUARD in piece or _MIXED.search(piece.lstrip(SPACE))
               for piece in self.ids):
            raise ValueError("pieces join letters with spaces, line breaks or other characters")
        self.guard = len(self.library.encode(_GUARD))
        self.numbers = list(range(len(self.surface)))
        self.names = list(map(str, self.numbers))
        self._tabulate_pairs()
        self.known: dict[str, tuple[int, ...]] = {}

    def _tabulate_pairs(self) -> None:
        """Sorted keys of all symbol pairs that form a piece, with its id and score. A symbol's code is its piece id, or
        lies above all ids for a character that is no piece."""
        size = len(self.surface)
        self.codes = np.arange(size, size + 0x110000)
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.codes[ord(piece)] = i
        self.codes[ord(" ")] = self.codes[ord(SPACE)]
        self.span = size + 0x110000 + 1
        single = {c: int(self.codes[ord(c)]) for c in set("".join(self.ids))}
        code = (single | self.ids).get
        found = [(left * self.span + right, i, self.scores[piece]) for piece, i in self.ids.items()
                 for cut in range(1, len(piece))
                 if (left := code(piece[:cut])) is not None and (right := code(piece[cut:])) is not None]
        keys, made, scores = zip(*sorted(found), (np.iinfo(np.int64).max, -1, -np.inf))  # the last stands for no piece
        self.pairs, self.made, self.pair_scores = np.array(keys), np.array(made), np.array(scores)

    def _find_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Places of symbol pairs in the table; the last one if they form no piece."""
        keys = left * self.span + right
        at = np.searchsorted(self.pairs, keys)
        return np.where(self.pairs[at] == keys, at, len(self.pairs) - 1)

    def merge(self, segments: list[str]) -> list[list[int]]:
        """Piece ids of each segment, by merging its best adjacent pair again and again."""
        out: list[list[int]] = [[] for _ in segments]
        order = np.argsort(np.fromiter(map(len, segments), int, len(segments)), kind="stable").tolist()
        long = next((k for k, i in enumerate(order) if len(segments[i]) > _LONGEST_KEPT), len(order))
        for start in range(0, long, _TOGETHER):
            some = order[start:min(long, start + _TOGETHER)]
            for i, codes in zip(some, self._merged_together([segments[i] for i in some])):
                out[i] = codes
        for i in order[long:]:
            merged = self._merged_by_agenda(list(segments[i].replace(" ", SPACE)))
            out[i] = [self.ids[s] if s in self.ids else int(self.codes[ord(s)]) for s in merged]
        size = len(self.surface)
        if max(chain.from_iterable(out), default=0) < size:
            return out
        return [[i for c in codes for i in ([c] if c < size else [self.bytes[b] for b in chr(c - size).encode()])]
                if max(codes) >= size else codes for codes in out]

    def _merged_together(self, segments: list[str]) -> list[list[int]]:
        """Codes of the symbols left in each segment. Every step merges the best pair of each segment that has one."""
        n, longest = len(segments), max(1, *map(len, segments))
        width = longest + 2  # a segment stands between two places without a symbol
        codes = np.full((n, width), -1)
        letters = np.array(segments, f"U{longest}").view(np.uint32).reshape(n, longest)
        inside = np.arange(longest) < np.fromiter(map(len, segments), int, n)[:, None]
        codes[:, 1:-1] = np.where(inside, self.codes[letters], -1)
        pairs = np.full((n, width), len(self.pairs) - 1)
        pairs[:, :-1] = self._find_pairs(codes[:, :-1], codes[:, 1:])
        scores = self.pair_scores[pairs]
        code, pair, score = codes.ravel(), pairs.ravel(), scores.ravel()  # views of the same places
        before, after = np.arange(-1, n * width - 1), np.arange(1, n * width + 1)
        rows = np.arange(n)
        while len(rows):
            left = rows * width + scores[rows].argmax(1)
            some = score[left] > -np.inf
            rows, left = rows[some], left[some]
            right = after[left]
            code[left], code[right], score[right] = self.made[pair[left]], -1, -np.inf
            after[left] = after[right]
            before[after[left]] = left
            for first in (before[left], left):
                pair[first] = self._find_pairs(code[first], code[after[first]])
                score[first] = self.pair_scores[pair[first]]
        ends = np.cumsum((codes >= 0).sum(1)).tolist()
        rest = code[code >= 0].tolist()
        return [rest[start:end] for start, end in zip([0, *ends], ends)]

    def _merged_by_scan(self, symbols: list[str]) -> list[str]:
        """The symbols left of one segment, by the same steps as in ``_merged_together``."""
        size = len(self.surface)
        codes = self._merged_together(["".join(symbols)])[0]
        return [self.library.id_to_piece(c) if c < size else chr(c - size) for c in codes]

    def _merged_by_agenda(self, symbols: list[str]) -> list[str]:
        before, after = list(range(-1, len(symbols) - 1)), list(range(1, len(symbols) + 1))
        end, scores = len(symbols), self.scores
        agenda = [(-scores[pair], i, pair) for i in range(end - 1)
                  if (pair := symbols[i] + symbols[i + 1]) in scores]
        heapify(agenda)
        while agenda:
            _, left, pair = heappop(agenda)
            right = after[left]
            if not symbols[left] or right >= end or symbols[left] + symbols[right] != pair:
                continue  # one of the two has been merged since
            symbols[left], symbols[right] = pair, ""
            after[left] = after[right]
            if after[left] < end:
                before[after[left]] = left
                if (new := pair + symbols[after[left]]) in scores:
                    heappush(agenda, (-scores[new], left, new))
            if before[left] >= 0 and (new := symbols[before[left]] + pair) in scores:
                heappush(agenda, (-scores[new], before[left], new))
        return list(filter(None, symbols))

    def learn(self, segments: list[str]) -> None:
        """Encode new segments and compare them with the library."""
        merged = self.merge(segments)
        expected = [ids[self.guard:] for ids in self.library.encode([_GUARD + s for s in segments], num_threads=1)]
        if merged != expected:
            segment, ids, other = next(x for x in zip(segments, merged, expected) if x[1] != x[2])
            raise ValueError(f"the library encodes {segment!r} as {other}, not as {ids}")
        shared = self.numbers.__getitem__  # a number of its own for each use would take much more memory
        self.known.update((segment, tuple(map(shared, ids))) for segment, ids in zip(segments, merged))

    def encode_texts(self, texts: pa.Array) -> Iterator[list[list[int]]]:
        """``encode_batch`` in small steps, so that only few texts are held in segments."""
        for start in range(0, len(texts), _TEXTS):
            yield self.encode_batch(texts.slice(start, _TEXTS).to_pylist())

    def encode_batch(self, texts: list[str | None]) -> list[list[int]]:
        """Piece ids of each text."""
        cut = [_SEGMENT.findall(" " + t.replace(SPACE, " ")) if t else [] for t in texts]
        if len(self.known) > _MOST_KEPT:
            self.known = dict(islice(self.known.items(), _MOST_KEPT // 2))  # frequent ones are met early
        new = list(set(filterfalse(self.known.__contains__, chain.from_iterable(cut))))
        self.learn(new)
        out = [list(chain.from_iterable(map(self.known.__getitem__, segments))) for segments in cut]
        for s in new:
            if len(s) > _LONGEST_KEPT:
                del self.known[s]
        return out

    def encode(self, text: str | None) -> list[int]:
        return self.encode_batch([text])[0]

    def decode(self, ids: list[int]) -> str:
        """Text of some ids; bytes that form no character become U+FFFD, and one leading space goes."""
        return b"".join(map(self.surface.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


def read_model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def default_model() -> bytes:
    """The piece vocabulary in the folder that $TOKENIZER_DIR names."""
    return read_model(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


def encode_pieces(docs: DataFrame, model: bytes, text: str = "text") -> F.Column:
    """Column of structs (``ids`` array of int, ``decoded`` string) for the whole texts of ``docs``.

    Null and empty texts have no ids and decode to an empty text.
    """
    kind = pa.struct([("ids", pa.list_(pa.int32())), ("decoded", pa.string())])

    @F.arrow_udf("ids array<int>, decoded string")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = PieceCodec(model)  # one for each task, so that what it keeps goes with the task
        for some in chain.from_iterable(map(codec.encode_texts, batches)):
            # Handed over in small arrays, so that neither side holds the pieces of a whole batch.
            yield pa.array([{"ids": np.array(ids, np.int32), "decoded": codec.decode(ids)} for ids in some], kind)

    return encode(docs[text])


def piece_digests(docs: DataFrame, model: bytes, text: str = "text") -> F.Column:
    """Column of structs (``n_tokens``, ``ids_sha256``, ``decoded_sha256``): what ``encode_pieces``
    returns, as its length and as SHA-256 digests of the comma-joined ids and of the decoded text."""
    kind = pa.struct([("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())])

    @F.arrow_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    def digest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = PieceCodec(model)
        for texts in batches:
            yield pa.array([{
                "n_tokens": len(ids), "ids_sha256": sha256(",".join(map(codec.names.__getitem__, ids)).encode()).hexdigest(),
                "decoded_sha256": sha256(codec.decode(ids).encode()).hexdigest()}
                for ids in chain.from_iterable(codec.encode_texts(texts))], kind)

    return digest(docs[text])


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's pieces."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    return docs.select("doc_id", piece_digests(docs, default_model()).alias("p")).select("doc_id", "p.*")
