"""Byte-level BPE encoding and decoding by replaying merges over many words at once.

The words of a slice of documents are laid out side by side as bytes. An index leads from
each pair of neighbouring tokens to the places where it stands, and merges are applied to
all words in the order of their ranks; only the neighbours of a merged pair are looked at
again. Each distinct word is merged once and looked up afterwards.

Pairs whose bytes together form the same token share one index entry, and of pairs that
share a token the left one counts, so ties fall as in a merge of each word by itself.
"""

from __future__ import annotations

import base64
import re
import sys
import unicodedata
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import corpus_table, tokenizer_file

#: How vocabularies of this family split a text into words before merging.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Chunks whose ids a Python worker keeps (the table is emptied when it is full), rows that it
#: holds as Python objects, and characters of text whose words are merged together.
KEPT_CHUNKS = 300_000
SLICE_ROWS = 2_000
SLICE_CHARS = 3_000_000
_BREAK, _GONE = 1 << 30, (1 << 30) + 1


@lru_cache(maxsize=1)
def newer_characters() -> str:
    """Letters and numbers of the regular expression library that are none for tiktoken.

    The two follow different editions of Unicode, so this can only be characters that
    are new. Tried out with a vocabulary in which "a" or "1" and such a character form
    one token: several ids mean that they were split.
    """
    out = []
    for kind, mate in (("L", "a"), ("N", "1")):
        known = regex.compile(rf"\p{{{kind}}}").match
        new = [c for c in map(chr, range(sys.maxunicode + 1)) if unicodedata.category(c) == "Cn" and known(c)]
        ranks = {bytes([b]): b for b in range(256)} | {(mate + c).encode(): 256 + i for i, c in enumerate(new)}
        ids = tiktoken.Encoding("pairs", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        out += [c for c in new if len(ids(mate + c)) > 1]
    return "".join(out)


def word_splitter(newer: str) -> Callable[[str], list[str]]:
    """Splits a text into words as tiktoken does; ``newer`` characters are signs."""
    split = regex.compile(SPLIT_PATTERN).findall
    if not newer:
        return split
    points = np.array(sorted(map(ord, newer)))
    runs = np.split(points, np.flatnonzero(np.diff(points) > 1) + 1)
    signs = "[" + "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs) + "]"
    exact = regex.compile(SPLIT_PATTERN.replace(r"[^\s\p{L}\p{N}]", rf"(?:[^\s\p{{L}}\p{{N}}]|{signs})")
                          .replace(r"\p{L}+", rf"(?:(?!{signs})\p{{L}})+")
                          .replace(r"\p{N}+", rf"(?:(?!{signs})\p{{N}})+")).findall
    may_hold_newer = re.compile(f"[{min(newer)}-{chr(sys.maxunicode)}]").search
    newer = frozenset(newer)

    def words(text: str) -> list[str]:
        if text.isascii():
            return [text] if text.isalpha() or text[:1] == " " and text[1:].isalpha() else split(text)
        return exact(text) if may_hold_newer(text) and not newer.isdisjoint(text) else split(text)

    return words


# Words start with white space or hold none, so a space or line break after another
# character always starts a new word. Where no white space precedes other white space and
# follows some, or ends the text, every space and line break does.
_chunk_starts = re.compile(r"(?<=\S)(?=[ \n])").split
_uneven_space = re.compile(r"\0|[ \n](?<=\s[ \n])(?:\s|\Z)").search


def chunks(text: str) -> list[str]:
    """The text cut at places where words start; most chunks are a word with its signs."""
    if _uneven_space(text):
        return _chunk_starts(text)
    return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")


class MergeReplay:
    """Encodes and decodes with a vocabulary of ``rank by token bytes``; a token's id is
    its rank."""

    def __init__(self, ranks: dict[bytes, int], newer: str):
        self.ranks = ranks
        self.words = word_splitter(newer)
        self.bytes_of = dict(zip(ranks.values(), ranks))
        self.letter = np.array([ranks[bytes([b])] for b in range(256)])
        self.merged = {ranks[t[:i]] << 32 | ranks[t[i:]]: rank for t, rank in ranks.items()
                       for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}
        self.known: dict[str, bytes] = {}

    def merge(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, as little-endian 32-bit integers."""
        merged = self.merged
        text = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum([0] + [len(word) + 1 for word in words])
        token = np.full(ends[-1] + 1, _BREAK)
        is_letter = np.ones(len(token), bool)
        is_letter[ends] = False
        token[is_letter] = self.letter[text]
        after, before = np.arange(1, len(token) + 1), np.arange(-1, len(token) - 1)
        places: dict[int, list[tuple[int, np.ndarray]]] = {}
        queue: list[int] = []

        def index(at: np.ndarray) -> None:
            """Note the pairs that start at ``at`` under the token that they form."""
            pairs = token[at] << 32 | token[after[at]]
            order = np.argsort(pairs)
            pairs, at = pairs[order], at[order]
            cuts = [0, *(np.flatnonzero(pairs[1:] != pairs[:-1]) + 1).tolist(), len(at)]
            for pair, start, stop in zip(pairs[cuts[:-1]].tolist(), cuts, cuts[1:]):
                rank = merged.get(pair)
                if rank is not None:
                    if rank not in places:
                        places[rank] = []
                        heappush(queue, rank)
                    places[rank].append((pair, at[start:stop]))

        if words:
            index(np.flatnonzero(is_letter))
        while queue:
            rank = heappop(queue)
            # Only pairs that no earlier merge has changed.
            at = [at[token[at] << 32 | token[after[at]] == pair] for pair, at in places.pop(rank)]
            at = np.unique(np.concatenate(at) if len(at) > 1 else at[0])
            later = at[:0]
            if len(at) > 1:
                shares = np.append(False, after[at[:-1]] == at[1:])
                if shares.any():  # of pairs that share a token, every other one from the left counts
                    i = np.arange(len(at))
                    at = at[(i - np.maximum.accumulate(np.where(shares, 0, i))) % 2 == 0]
                touches = np.append(False, after[after[at[:-1]]] == at[1:])
                if touches.any():  # the pair before may first take this one's first token
                    touches[touches] = [merged.get(rank << 32 | t, rank) < rank for t in token[at[touches]].tolist()]
                    later, at = at[touches], at[~touches]
            if len(at):
                gone = after[at]
                token[at], token[gone] = rank, _GONE
                after[at] = after[gone]
                before[after[at]] = at
                index(np.concatenate([before[at], at, later]))
        left = token != _GONE
        starts = np.cumsum(left)[ends] * 4
        ids = token[left].astype("<u4").tobytes()
        return [ids[a:b - 4] for a, b in zip(starts.tolist(), starts[1:].tolist())]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian 32-bit integers."""
        known = self.known
        if len(known) > KEPT_CHUNKS:
            known.clear()
        split = [chunks(text) for text in texts]
        found = [list(map(known.get, part)) for part in split]
        open_texts = [i for i, ids in enumerate(found) if None in ids]
        new = {chunk for i in open_texts for chunk, ids in zip(split[i], found[i]) if ids is None}
        new = {chunk: self.words(chunk) for chunk in new}
        # Most new chunks are a known word with another sign, and a word is a chunk by itself.
        ids_of = {word: known.get(word) for part in new.values() for word in part}
        words = {word: word.encode() for word, ids in ids_of.items() if ids is None}
        # A word that is a token itself is never split, even where merges don't lead to it.
        ids_of.update((word, array("I", [self.ranks[code]]).tobytes()) for word, code in words.items() if code in self.ranks)
        rest = [word for word in words if ids_of[word] is None]
        ids_of.update(zip(rest, self.merge([words[word] for word in rest])))
        known.update((word, ids_of[word]) for word in rest)
        known.update((chunk, b"".join([ids_of[word] for word in part])) for chunk, part in new.items())
        for i in open_texts:
            found[i] = map(known.__getitem__, split[i])
        return list(map(b"".join, found))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=1)
def replay_of(rank_file: bytes, newer: str) -> MergeReplay:
    """The encoder of a rank file: a base64 token and its rank on each line."""
    lines = (line.split() for line in rank_file.splitlines() if line.strip())
    return MergeReplay({base64.b64decode(token): int(rank) for token, rank in lines}, newer)


def _slices(texts: list[str]) -> Iterator[list[str]]:
    part, chars = [], 0
    for text in texts:
        part.append(text)
        chars += len(text)
        if chars >= SLICE_CHARS:
            yield part
            part, chars = [], 0
    yield part


def _mapped(rows: DataFrame, key: str, column: str, out: str, rank_file: str, decode: bool) -> DataFrame:
    with open(rank_file, "rb") as f:
        shared = rows.sparkSession.sparkContext.broadcast((f.read(), newer_characters()))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replay = replay_of(*shared.value)
        parts = (batch.slice(at, SLICE_ROWS) for batch in batches for at in range(0, batch.num_rows, SLICE_ROWS))
        for batch in parts:
            values = batch.column(1).to_pylist()
            if decode:
                result = [replay.decode(ids or b"") for ids in values]
            else:
                result = [ids for part in _slices([text or "" for text in values]) for ids in replay.encode(part)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(result, pa.binary())], [key, out])

    return rows.select(key, column).mapInArrow(
        convert, f"`{key}` {rows.schema[key].dataType.simpleString()}, {out} binary")


def encode_documents(docs: DataFrame, rank_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``ids`` (binary, little-endian 32-bit integers) of every whole text.

    ``rank_file`` is read by the caller's process and sent to the executors. Texts are
    encoded as ordinary text: nothing in them stands for a special token. A null text counts
    as empty and has no ids; repeated rows and null keys stay, other columns are left out.
    """
    return _mapped(docs, key, text, "ids", rank_file, decode=False)


def decode_documents(encoded: DataFrame, rank_file: str, key: str = "doc_id") -> DataFrame:
    """``key`` and ``decoded``, the bytes that the ``ids`` of :func:`encode_documents` stand
    for. Null ids give no bytes."""
    return _mapped(encoded, key, "ids", "decoded", rank_file, decode=True)


def encode_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts and digests of the ids and of the decoded bytes of all documents."""
    file = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = encode_documents(corpus_table(spark, source_dir, "documents"), file)
    digests = encoded.select(F.struct("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                                      F.sha2("ids", 256).alias("ids_sha256")).alias("row"), "ids")
    return decode_documents(digests, file, key="row").select("row.*", F.sha2("decoded", 256).alias("decoded_sha256"))
