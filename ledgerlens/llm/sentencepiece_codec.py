"""Encoding and decoding with SentencePiece models on the tokenizers library.

The model file is a protobuf message. From it the codec rebuilds the normaliser (the
compiled character map, white space rules and the metaspace marker), the model (merge
ranks of a BPE model, or the scores of a unigram model, with byte fallback) and the
decoder. New words are also encoded by the SentencePiece library itself, so that every
document reports whether both agree.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto
from tokenizers import Regex, Tokenizer, decoders, models, normalizers

from ledgerlens.llm.common import corpus_table, tokenizer_file

SPACE = "▁"  # the metaspace marker that stands for a space
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, BYTE = 1, 2, 3, 4, 6  # kinds of pieces
UNIGRAM, BPE = 1, 2  # kinds of models
#: Words whose ids a Python worker keeps; the table is emptied when it is full.
CACHED_WORDS = 800_000


def model_tokenizer(model: ModelProto) -> Tokenizer:
    """The model as a tokenizer of the tokenizers library, with normaliser and decoder."""
    pieces, trained = [p.piece for p in model.pieces], model.trainer_spec
    unknown = next(i for i, p in enumerate(model.pieces) if p.type == UNKNOWN)
    if trained.model_type == UNIGRAM:
        core = models.Unigram([(p.piece, p.score) for p in model.pieces], unknown, trained.byte_fallback)
    elif trained.model_type == BPE:
        # A pair merges in the order of the score of what it makes.
        ids = {piece: i for i, piece in enumerate(pieces)}
        merges = [(-p.score, ids[p.piece[:cut]], ids[p.piece[cut:]])
                  for p in model.pieces if p.type == NORMAL for cut in range(1, len(p.piece))
                  if p.piece[:cut] in ids and p.piece[cut:] in ids]
        core = models.BPE(ids, [(pieces[a], pieces[b]) for _, a, b in sorted(merges)],
                          unk_token=pieces[unknown], fuse_unk=True, byte_fallback=trained.byte_fallback)
    else:
        raise ValueError("only unigram and BPE models are supported")
    rules, steps = model.normalizer_spec, []
    if rules.precompiled_charsmap:
        steps.append(normalizers.Precompiled(rules.precompiled_charsmap))
    if rules.remove_extra_whitespaces:
        steps += [normalizers.Replace(Regex("^ +| +$"), ""), normalizers.Replace(Regex(" {2,}"), " ")]
    if rules.add_dummy_prefix:
        steps.append(normalizers.Prepend(" "))
    tokenizer = Tokenizer(core)
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE)])
    tokenizer.decoder = decoders.Sequence([
        decoders.Replace(SPACE, " "), decoders.ByteFallback(), decoders.Fuse(),
        *[decoders.Strip(" ", 1, 0)] * rules.add_dummy_prefix])
    return tokenizer


def space_run_pieces(model: ModelProto) -> dict[int, int]:
    """Length to id of the pieces of spaces only, if a BPE model merges these after all others
    and gives them one score; else empty."""
    runs = {len(p.piece): i for i, p in enumerate(model.pieces) if p.type == NORMAL and not p.piece.strip(SPACE)}
    scores = {model.pieces[i].score for size, i in runs.items() if size > 1}
    others = [p.score for p in model.pieces if p.type == NORMAL and len(p.piece) > 1 and p.piece.strip(SPACE)]
    last = model.trainer_spec.model_type == BPE and 1 in runs and len(scores) == 1 and max(scores) < min(others, default=0)
    return runs if last else {}


class Codec:
    """Encodes and decodes batches of texts with one SentencePiece model.

    Where no piece has a marker after another character, tokens never reach over the
    start of a word, so each new word is encoded once and looked up afterwards.
    """

    def __init__(self, serialized: bytes, threads: int = 1):
        model = ModelProto.FromString(serialized)
        self.tokenizer = model_tokenizer(model)
        self.words = Tokenizer.from_str(self.tokenizer.to_str())
        self.words.normalizer = normalizers.Sequence([])
        self.reference = SentencePieceProcessor(model_proto=serialized)
        self.threads = threads
        self.runs = space_run_pieces(model)
        self.spaces = np.zeros(len(model.pieces), np.int64)
        self.spaces[list(self.runs.values())] = list(self.runs)
        rules = model.normalizer_spec
        self.prefixed = rules.add_dummy_prefix
        self.plain = not rules.precompiled_charsmap and not rules.remove_extra_whitespaces
        self.by_word = (self.plain and self.prefixed
                        and not any(SPACE in p.piece.lstrip(SPACE) or p.type == USER_DEFINED for p in model.pieces))
        self.known: dict[str, bytes] = {}
        self.differ: set[str] = set()
        self.lossy: set[str] = set()

    def _learn(self, words: set[str]) -> None:
        new = sorted(words)
        ours = [e.ids for e in self.words.encode_batch_fast([SPACE + w for w in new], add_special_tokens=False)]
        theirs = self.reference.encode(new, num_threads=self.threads)
        for word, a, b, back in zip(new, ours, theirs, self.decode(ours)):
            self.known[word] = array("i", a).tobytes()
            if a != b:
                self.differ.add(word)
            if back != word:
                self.lossy.add(word)

    def _merge_leftmost(self, ids: list[int]) -> list[int]:
        """Cut runs of spaces as equal scores ask for: the leftmost pair that can merge does so
        first. Merge ranks can't say that, as every pair has a rank of its own."""
        sizes = self.spaces[ids]
        inside = np.concatenate([[False], sizes > 0, [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        out, done = [], 0
        for start, end in zip(edges[0::2].tolist(), edges[1::2].tolist()):
            if end - start > 1:
                cut = []
                for _ in range(sizes[start:end].sum()):
                    cut.append(1)
                    while len(cut) > 1 and cut[-2] + cut[-1] in self.runs:
                        cut[-2:] = [cut[-2] + cut[-1]]
                out += ids[done:start] + [self.runs[size] for size in cut]
                done = end
        return out + ids[done:]

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[bool], list[bool]]:
        """The ids of each text, whether the SentencePiece library gives the same, and
        whether decoding gives the normalised text back."""
        # Runs of spaces have pieces of their own, so those texts are encoded whole.
        split = [t.split(" ") if self.by_word and t and t[0] != " " and "  " not in t and SPACE not in t
                 and t[-1] != " " else None for t in texts]
        new = set().union(*(words for words in split if words)) - self.known.keys()
        if len(self.known) + len(new) > CACHED_WORDS:
            for kept in (self.known, self.differ, self.lossy):
                kept.clear()
            new = set().union(*(words for words in split if words))
        if new:
            self._learn(new)
        whole = [texts[i] for i, words in enumerate(split) if words is None]
        direct = [e.ids for e in self.tokenizer.encode_batch_fast(whole, add_special_tokens=False)]
        if self.runs:
            direct = [self._merge_leftmost(ids) for ids in direct]
        own = iter(zip(whole, direct, self.reference.encode(whole, num_threads=self.threads), self.decode(direct)))
        out = []
        for words in split:
            if words is None:
                text, ids, theirs, back = next(own)
                out.append((np.array(ids, "<i4"), ids == theirs, back == self.normalised(text)))
            else:
                out.append((np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<i4"),
                            not self.differ or self.differ.isdisjoint(words),
                            not self.lossy or self.lossy.isdisjoint(words)))
        return tuple(map(list, zip(*out))) if out else ([], [], [])

    def decode(self, ids: list[list[int]]) -> list[str]:
        return self.tokenizer.decode_batch(ids, skip_special_tokens=True)

    def normalised(self, text: str) -> str:
        """What decoding the ids of ``text`` should give."""
        text = self.tokenizer.normalizer.normalize_str(text).replace(SPACE, " ")
        return text[1:] if self.prefixed else text


@lru_cache(maxsize=2)
def codec(serialized: bytes, threads: int) -> Codec:
    return Codec(serialized, threads)


def encode_documents(docs: DataFrame, model_file: str, key: str = "doc_id", text: str = "text",
                     threads: int = 1) -> DataFrame:
    """Per document: ``ids``, ``n_tokens``, ``parity`` (the SentencePiece library gives the
    same ids) and ``round_trip`` (decoding gives the normalised text back).

    A null or empty text has no ids. ``model_file`` is read by the caller's process and
    sent to the executors. ``threads`` is the number per task for both libraries; above 1
    it should match ``spark.task.cpus``.
    """
    with open(model_file, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        use = codec(model.value, threads)
        for large in batches:
            for start in range(0, large.num_rows, 256):
                batch = large.slice(start, 256)
                texts = [t or "" for t in batch.column(1).to_pylist()]
                ids, same, back = use.encode(texts)
                sizes = np.array([len(x) for x in ids], "int32")
                offsets = np.concatenate([[0], np.cumsum(sizes)]).astype("int32")
                flat = pa.array(np.concatenate(ids) if ids else np.array([], "int32"), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.ListArray.from_arrays(pa.array(offsets), flat),
                     pa.array(sizes.astype("int64")), pa.array(same, pa.bool_()), pa.array(back, pa.bool_())],
                    [key, "ids", "n_tokens", "parity", "round_trip"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(
        encode, f"`{key}` {kind}, ids array<int>, n_tokens long, parity boolean, round_trip boolean")


def decode_documents(encoded: DataFrame, model_file: str, ids: str = "ids", text: str = "text",
                     threads: int = 1) -> DataFrame:
    """Add ``text``, decoded from the ``ids`` column; null ids give a null text."""
    with open(model_file, "rb") as f:
        model = encoded.sparkSession.sparkContext.broadcast(f.read())
    encoded = encoded.drop(text)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        use = codec(model.value, threads)
        for batch in batches:
            lists = batch.column(batch.schema.get_field_index(ids)).to_pylist()
            texts = use.decode([x or [] for x in lists])
            out = pa.array([None if x is None else t for x, t in zip(lists, texts)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, out], [*batch.schema.names, text])

    return encoded.mapInArrow(decode, StructType([*encoded.schema, StructField(text, StringType())]))


def encode_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document encoded with the 32,000-piece BPE model."""
    return encode_documents(corpus_table(spark, source_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
