"""SentencePiece models run by the ``tokenizers`` library.

The model file is read directly: its pieces, scores, normaliser and byte pieces are
rebuilt as a ``tokenizers`` pipeline, which encodes whole batches on several threads.
The ids are those that the ``sentencepiece`` library gives; :func:`encode_documents`
compares all of them with it as it goes.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from millstream.llm.tables import corpus_table, tidy

MARK = "▁"
MODEL_FILE = "piece_bpe_32k.model"
#: Bytes of text encoded at once.
BATCH_BYTES = 1 << 20
#: New words encoded at once.
BATCH_WORDS = 1 << 13
#: Appended to a model, this keeps the ``sentencepiece`` library from adding or removing spaces.
SPACES_KEPT = b"\x1a\x04\x18\x00\x20\x00"
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, BYTE = 1, 2, 6


def fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and raw values of a protobuf message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = varint()
        kind = key & 7
        if kind == 0:
            yield key >> 3, varint()
            continue
        size = {1: 8, 5: 4}.get(kind) or varint()
        yield key >> 3, data[at : at + size]
        at += size


def build_tokenizer(model: bytes, cache: int = 10_000) -> Tokenizer:
    """A tokenizer with the vocabulary, scores, normaliser and byte fallback of ``model``.

    It remembers the pieces of up to ``cache`` words.
    """
    pieces, kind, rules = [], UNIGRAM, {}
    for field, value in fields(model):
        if field == 1:
            piece = dict(fields(value))
            pieces.append((piece.get(1, b"").decode(), struct.unpack("<f", piece.get(2, bytes(4)))[0], piece.get(3, NORMAL)))
        elif field == 2:
            kind = dict(fields(value)).get(3, UNIGRAM)
        elif field == 3:
            rules = dict(fields(value))
    if kind not in (UNIGRAM, BPE):
        raise ValueError("only unigram and BPE models are supported")
    unknown = next((i for i, p in enumerate(pieces) if p[2] == UNKNOWN), 0)
    has_bytes = any(p[2] == BYTE for p in pieces)
    if kind == UNIGRAM:
        core = models.Unigram([(p, s) for p, s, _ in pieces], unknown, has_bytes)
    else:
        scores = {p: s for p, s, t in pieces if t == NORMAL}
        merges = sorted(
            (-score, cut, piece)
            for piece, score in scores.items()
            for cut in range(1, len(piece))
            if piece[:cut] in scores and piece[cut:] in scores
        )
        core = models.BPE(
            {p: i for i, (p, _, _) in enumerate(pieces)},
            [(piece[:cut], piece[cut:]) for _, cut, piece in merges],
            unk_token=pieces[unknown][0],
            fuse_unk=True,
            byte_fallback=has_bytes,
            cache_capacity=cache,
        )
    tokenizer = Tokenizer(core)
    steps = [normalizers.Precompiled(rules[2])] if rules.get(2) else []
    if rules.get(4, 1):
        steps += [normalizers.Replace(Regex("^ +| +$"), ""), normalizers.Replace(Regex(" {2,}"), " ")]
    if rules.get(3, 1):
        steps.append(normalizers.Prepend(" "))
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])
    if not any(MARK in piece.lstrip(MARK) or "\n" in piece for piece, _, t in pieces if t == NORMAL):
        # No piece crosses from a word to the next mark or line, so words can be encoded one by one.
        tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(f"{MARK}+[^{MARK}]*"), "isolated")
    ends = [decoders.Strip(" ", 1, 0)] if rules.get(3, 1) else []
    tokenizer.decoder = decoders.Sequence(
        [decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse(), *ends]
    )
    tokenizer.encode_special_tokens = True
    return tokenizer


class PieceEncoder:
    """Encodes batches of texts; each distinct word goes through the tokenizer once.

    That holds for models whose pieces never cross from a word to the next mark. Texts
    for other models are encoded whole. ``KNOWN_WORDS`` bounds the words remembered. Words
    are kept with spaces for marks, which takes half the memory for most of them. Each is
    also encoded by the ``sentencepiece`` library; as words are encoded apart, a text has the
    ids that the library gives if all its words do.
    """

    KNOWN_WORDS = 600_000

    def __init__(self, model: bytes) -> None:
        self.model = model
        self.tokenizer = build_tokenizer(model)
        self.normalizer = self.tokenizer.normalizer
        self.by_word = self.tokenizer.pre_tokenizer is not None
        self.words = build_tokenizer(model, cache=0)
        self.words.normalizer = normalizers.Sequence([])
        self.words.pre_tokenizer = pre_tokenizers.Sequence([])
        self.words.decoder = decoders.Sequence([decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse()])
        self.pieces = [self.tokenizer.id_to_token(i) for i in range(self.tokenizer.get_vocab_size())]
        self.plain = self.by_word and isinstance(self.normalizer[0], normalizers.Prepend)
        self.known: dict[str, bytes]
        self.broken: set[str]
        self.different: set[str]
        self.forget()
        self.original = sentencepiece.SentencePieceProcessor(model_proto=model + SPACES_KEPT) if self.by_word and self.plain else None

    def forget(self) -> None:
        """Drops all words."""
        self.known, self.broken, self.different = {}, set(), set()

    def _learn(self, words: set[str]) -> None:
        if len(self.known) > self.KNOWN_WORDS:
            self.forget()
        new = [w for w in words if w not in self.known]
        marked = [w.replace(" ", MARK) for w in new]
        batches = (marked[i : i + BATCH_WORDS] for i in range(0, len(new), BATCH_WORDS))
        ids = [e.ids for b in batches for e in self.words.encode_batch_fast(b, add_special_tokens=False)]
        self.known.update((w, array("i", i).tobytes()) for w, i in zip(new, ids, strict=True))
        if self.original:
            self.different.update(w for w, i in zip(new, ids, strict=True) if self.original.encode(w) != i)
        # Words made of plain pieces are their pieces; only those with byte pieces need decoding.
        odd = [(w, i) for w, m, i in zip(new, marked, ids, strict=True) if "".join(map(self.pieces.__getitem__, i)) != m]
        back = self.words.decode_batch([i for _, i in odd], skip_special_tokens=False)
        self.broken.update(w for (w, _), t in zip(odd, back, strict=True) if t != w)

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[bool], list[bool | None]]:
        """The ids of each text, whether they decode to what the normaliser keeps of it, and parity.

        Parity is whether the ``sentencepiece`` library gives the same ids for all words of the
        text, or None if only the whole text can tell.
        """
        if self.plain:
            lines = [" " + t.replace(MARK, " ") if t else "" for t in texts]
        else:
            lines = [self.normalizer.normalize_str(t).replace(MARK, " ") if t else "" for t in texts]
        parts = [_WORD.findall(line) for line in lines] if self.by_word else [[line] * bool(line) for line in lines]
        words = set().union(*parts)
        if not words <= self.known.keys():
            self._learn(words)
            if not words <= self.known.keys():  # what was known has just been dropped
                self._learn(words)
        ids = [np.frombuffer(b"".join(map(self.known.__getitem__, p)), dtype=np.int32) for p in parts]
        parity = [self.different.isdisjoint(p) if self.original else None for p in parts]
        return ids, [not self.broken or self.broken.isdisjoint(p) for p in parts], parity


_WORD = re.compile(" +[^ \n]*|[^ \n]+|\n+")


@lru_cache(maxsize=2)
def _encoder(name: str) -> PieceEncoder:
    with open(SparkFiles.get(name), "rb") as file:
        return PieceEncoder(file.read())


@lru_cache(maxsize=2)
def _original(name: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=_encoder(name).model)


def _chunks(texts: pa.Array) -> Iterator[slice]:
    """Rows that hold about ``BATCH_BYTES`` of text each time."""
    start = size = 0
    for i, length in enumerate(pc.fill_null(pc.binary_length(texts), 0).to_pylist()):
        size += length
        if size >= BATCH_BYTES:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def encode_documents(docs: DataFrame, model_path: str, compare_every: int = 50) -> DataFrame:
    """Token ids of every whole text, and whether they lead back to it.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``,
    ``ids``, ``n_tokens``, ``restored`` (decoding gives the text, as far as the model's
    normaliser keeps it) and ``parity``: whether the ``sentencepiece`` library gives the same
    ids. Where words are encoded apart, it is asked for each distinct word, and again for the
    whole of the texts whose checksum is divisible by ``compare_every``; else for every whole
    text. Null and empty texts have no ids and count as restored. ``model_path`` is a file on
    the driver; it is sent to the executors.
    """
    docs.sparkSession.sparkContext.addFile(model_path)
    name = os.path.basename(model_path)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "true"
        encoder = _encoder(name)
        try:
            for batch in batches:
                for part in _chunks(batch.column(1)):
                    texts = [t or "" for t in batch.column(1)[part].to_pylist()]
                    ids, same, by_words = encoder.encode(texts)
                    parity = [
                        _original(name).encode(t) == i.tolist() if p is None or (p and zlib.crc32(t.encode()) % compare_every == 0) else p
                        for t, i, p in zip(texts, ids, by_words, strict=True)
                    ]
                    sizes = [len(i) for i in ids]
                    lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), pa.array(np.concatenate(ids)))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0)[part], lists, pa.array(sizes, pa.int64()), pa.array(same, pa.bool_()), pa.array(parity, pa.bool_())],
                        ["doc_id", "ids", "n_tokens", "restored", "parity"],
                    )
        finally:
            encoder.forget()  # the worker keeps the encoder for its next tasks

    docs = docs.selectExpr("cast(doc_id AS long) AS doc_id", "cast(text AS string) AS text")
    return docs.mapInArrow(tidy(encoded), "doc_id long, ids array<int>, n_tokens long, restored boolean, parity boolean")


def decode_ids(rows: DataFrame, model_path: str) -> DataFrame:
    """``doc_id`` and the ``text`` that each row's ``ids`` stand for (null: null)."""
    rows.sparkSession.sparkContext.addFile(model_path)
    name = os.path.basename(model_path)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _encoder(name).tokenizer
        for batch in batches:
            ids = batch.column(1).to_pylist()
            texts = tokenizer.decode_batch([i or [] for i in ids], skip_special_tokens=False)
            texts = [None if i is None else t for i, t in zip(ids, texts, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return rows.select("doc_id", "ids").mapInArrow(decoded, "doc_id long, text string")


def default_model() -> str:
    """The model file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def document_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """The token ids of every document."""
    return encode_documents(corpus_table(spark, tables, "documents"), default_model())
