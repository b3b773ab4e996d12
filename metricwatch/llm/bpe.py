"""Byte-level BPE encoding and decoding with a sentencepiece model made from a rank file."""

from __future__ import annotations

import base64
import os
import re
import struct
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Splits a text into the pieces that are encoded one by one.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPLIT = regex.compile(SPLIT_PATTERN).findall
#: White space and the characters up to the next; no piece reaches over such a border.  Python's ``\s`` has four
#: control characters more than the split pattern's.
WORDS = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+").findall
RANK_FILE = "byte_bpe_50k.tiktoken"
#: Encoded words that a worker remembers, and the longest one it does.
REMEMBERED = 250_000
REMEMBERED_CHARS = 64
TEXTS_AT_ONCE = 512
#: Byte b is written as the character U+0100 + b, so no piece holds white space or a control character.
FIRST_CHAR = 0x100
_TO_PIECE = {b: FIRST_CHAR + b for b in range(256)}

# Field numbers and values of sentencepiece's published model format.
_PIECE_STRING, _PIECE_SCORE, _PIECE_TYPE, _UNKNOWN_PIECE = 1, 2, 3, 2
_MODEL_PIECES, _MODEL_TRAINER, _MODEL_NORMALIZER = 1, 2, 3
_TRAINER_MODEL_TYPE, _BPE = 3, 2
_NORMALIZER_NAME, _ADD_DUMMY_PREFIX, _REMOVE_EXTRA_WHITESPACES, _ESCAPE_WHITESPACES = 1, 3, 4, 5


def read_ranks(path: str) -> list[bytes]:
    """The byte string of every token id, from lines of base64 and rank."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in (x.split() for x in lines if x.strip())}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError(f"the ranks in {path} are not 0 to {len(ranks) - 1}")
    return [ranks[i] for i in range(len(ranks))]


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes(out + bytes([n]))


def _number(field: int, value: int) -> bytes:
    return _varint(field << 3) + _varint(value)


def _bytes(field: int, value: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(value)) + value


def _score(field: int, value: float) -> bytes:
    return _varint(field << 3 | 5) + struct.pack("<f", value)


def as_piece(data: bytes) -> str:
    """Bytes as the characters that stand for them in the model."""
    return data.decode("latin-1").translate(_TO_PIECE)


def serialise_model(tokens: list[bytes]) -> bytes:
    """A sentencepiece BPE model whose ids are the ranks; merging by score is then merging by lowest rank."""
    pieces = [_bytes(_MODEL_PIECES, _bytes(_PIECE_STRING, as_piece(t).encode()) + _score(_PIECE_SCORE, -float(rank)))
              for rank, t in enumerate(tokens)]
    pieces.append(_bytes(_MODEL_PIECES, _bytes(_PIECE_STRING, b"<unk>") + _score(_PIECE_SCORE, 0.0)
                         + _number(_PIECE_TYPE, _UNKNOWN_PIECE)))
    trainer = _number(_TRAINER_MODEL_TYPE, _BPE)
    normalizer = (_bytes(_NORMALIZER_NAME, b"identity") + _number(_ADD_DUMMY_PREFIX, 0)
                  + _number(_REMOVE_EXTRA_WHITESPACES, 0) + _number(_ESCAPE_WHITESPACES, 0))
    return b"".join(pieces) + _bytes(_MODEL_TRAINER, trainer) + _bytes(_MODEL_NORMALIZER, normalizer)


def split_word(word: str) -> list[str]:
    """The split pattern's matches in a word; most words need only a look at their letters."""
    letters = word[1:]
    if word[0] == " " and letters.isalpha():
        return [word]
    if word[0] == " " and word[-1] in ".,;:!?" and letters[:-1].isalpha():
        return [word[:-1], word[-1]]
    return SPLIT(word)


class ByteBpe:
    """Encodes texts to token ids and ids back to bytes."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.model = sentencepiece.SentencePieceProcessor(model_proto=serialise_model(tokens))
        # 32-bit ids of each word and piece, as bytes
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        """Encode words not met before, each split piece separately."""
        split = [split_word(word) for word in words]
        pieces = self.pieces
        if new := list({piece for found in split for piece in found if piece not in pieces}):
            for piece, ids in zip(new, self.model.encode([as_piece(p.encode()) for p in new], num_threads=1)):
                pieces[piece] = array("i", ids).tobytes()
        for word, found in zip(words, split):
            self.words[word] = b"".join(map(pieces.__getitem__, found))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text, without special tokens."""
        split = [WORDS(text) for text in texts]
        new = [word for word in set(chain.from_iterable(split)) if word not in self.words]
        self._learn(new)
        ids = [np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.int32) for words in split]
        for word in new:
            if len(word) > REMEMBERED_CHARS:
                del self.words[word]
                for piece in split_word(word):
                    self.pieces.pop(piece, None)
        for known in (self.words, self.pieces):
            if len(known) > REMEMBERED:
                known.clear()
        return ids

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def _worker_codec(tokens: tuple[bytes, ...]) -> ByteBpe:
    """The codec of a Python worker, which keeps it from task to task."""
    return ByteBpe(list(tokens))


def encode_texts(docs: DataFrame, tokenizer_dir: str | None = None, rank_file: str = RANK_FILE, decode: bool = True) -> DataFrame:
    """``(doc_id, ids, decoded)``: the token ids of every whole text and, with ``decode``, the bytes they decode to.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A NULL
    or empty text has no ids and decodes to no bytes.  Repeated rows are
    encoded each.  ``tokenizer_dir`` defaults to the environment variable
    TOKENIZER_DIR on the driver; the vocabulary, of fixed size, is sent to the
    executors, so they need no access to that folder.
    """
    columns = {"ids": ("array<int>", pa.list_(pa.int32()))}
    if not decode:
        return _per_text(docs, tokenizer_dir, rank_file, columns, lambda ids, _: (ids,))
    return _per_text(docs, tokenizer_dir, rank_file, {**columns, "decoded": ("binary", pa.binary())},
                     lambda ids, codec: (ids, codec.decode(ids)))


def _digests(ids: np.ndarray, codec: ByteBpe) -> tuple[int, str, str]:
    return len(ids), sha256(" ".join(map(str, ids.tolist())).encode()).hexdigest(), sha256(codec.decode(ids)).hexdigest()


def encoding_digests(docs: DataFrame, tokenizer_dir: str | None = None, rank_file: str = RANK_FILE) -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)``: digests of what ``encode_texts`` returns."""
    return _per_text(docs, tokenizer_dir, rank_file, {"n_tokens": ("long", pa.int64()),
                                                      "ids_sha256": ("string", pa.string()),
                                                      "decoded_sha256": ("string", pa.string())}, _digests)


def _per_text(docs: DataFrame, tokenizer_dir: str | None, rank_file: str, columns: dict[str, tuple[str, pa.DataType]],
              result: Callable[[np.ndarray, ByteBpe], tuple]) -> DataFrame:
    tokens = tuple(read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], rank_file)))
    sent = docs.sparkSession.sparkContext.broadcast(tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _worker_codec(sent.value)
        for batch in batches:
            for part in (batch.slice(i, TEXTS_AT_ONCE) for i in range(0, batch.num_rows, TEXTS_AT_ONCE)):
                encoded = codec.encode([text or "" for text in part.column(1).to_pylist()])
                rows = [result(ids, codec) for ids in encoded]
                yield pa.record_batch([part.column(0), *(pa.array(values, kind) for values, (_, kind)
                                                         in zip(zip(*rows), columns.values()))],
                                      names=["doc_id", *columns])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(run, ", ".join(["doc_id long", *(f"{name} {kind}" for name, (kind, _) in columns.items())]))
