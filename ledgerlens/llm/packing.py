"""Packing tokenised documents into full training sequences.

Documents are tokenised, closed with an end token and cut only when they are longer
than a sequence. The pieces are then packed by minimum bin slack: each sequence gets
the fullest combination of the lengths still available, found by subset-sum dynamic
programming over bitsets, and what it uses is removed.

Only lengths matter to that choice, and there are at most ``seq_len`` of them. So the
plan is made over the histogram of lengths, one pattern at a time, and each pattern is
repeated for as long as its lengths last. Pieces find their place by their rank among
the pieces of the same length, which is counted per input partition first, so that no
length is ever gathered in one task.
"""

from __future__ import annotations

import json
from array import array
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm.common import corpus_table, materialize, tokenizer_file

SEQUENCE_TOKENS = 1024
END_TOKEN = 2
#: Words whose ids a Python worker keeps; the table is emptied when it is full.
CACHED_WORDS = 400_000
#: The tokenizers library splits texts with more white space in a row than this: tiktoken's
#: regular expressions give up on a million.
LONGEST_SPACE = 10_000
#: How byte-level BPE vocabularies of this family split a text before merging.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
PIECE_SCHEMA = "{key} {key_type}, piece int, start long, length long, ids_crc32 long"


def _byte_of_char() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others as the
    code points from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def byte_bpe_encoder(definition: str) -> Callable[[str], bytes]:
    """A function from a text to its ids as little-endian 32-bit integers, for a
    byte-level BPE tokenizer definition (the JSON of the tokenizers library).

    A space after a character that is no white space always starts a new word in this
    family, so words between spaces are encoded once and looked up afterwards. Added
    tokens written out in a text get their own ids, and what is between them is encoded
    by itself.
    """
    spec = json.loads(definition)
    added = {t["content"]: array("I", [t["id"]]).tobytes() for t in spec["added_tokens"]}
    byte_of = _byte_of_char()
    ranks = {bytes(byte_of[c] for c in token): i
             for token, i in spec["model"]["vocab"].items() if token not in added}
    encode = tiktoken.Encoding("vocabulary", pat_str=WORD_PATTERN, mergeable_ranks=ranks,
                               special_tokens={}).encode_ordinary
    doubled = regex.compile(r"\s ")
    much_space = regex.compile(rf"\s{{{LONGEST_SPACE}}}")
    whole = lru_cache(maxsize=1)(lambda: Tokenizer.from_str(definition))
    known: dict[str, bytes] = {}

    def plain_ids(text: str) -> bytes:
        if doubled.search(text):
            if much_space.search(text):
                return array("I", whole().encode(text, add_special_tokens=False).ids).tobytes()
            return array("I", encode(text)).tobytes()
        first, *words = text.split(" ")
        found = [known.get(w) for w in words]
        if None in found:
            if len(known) > CACHED_WORDS:
                known.clear()
            for i, (word, code) in enumerate(zip(words, found)):
                if code is None:
                    found[i] = known[word] = array("I", encode(" " + word)).tobytes()
        return array("I", encode(first)).tobytes() + b"".join(found)

    if not added:
        return plain_ids
    # Of added tokens that start at the same place, the longest counts.
    split = regex.compile(f"({'|'.join(map(regex.escape, sorted(added, key=len, reverse=True)))})").split

    def ids(text: str) -> bytes:
        if not any(token in text for token in added):
            return plain_ids(text)
        return b"".join(added[part] if i % 2 else plain_ids(part) for i, part in enumerate(split(text)))

    return ids


def token_pieces(docs: DataFrame, tokenizer_json: str, seq_len: int = SEQUENCE_TOKENS,
                 end_token: int = END_TOKEN, key: str = "doc_id", text: str = "text",
                 with_ids: bool = False) -> DataFrame:
    """One row per piece of each document: its number from 0, first token, length and the
    CRC-32 of its ids (and the ids as ``ids`` with ``with_ids``).

    A null text counts as empty; every document ends with ``end_token``. Documents of
    more than ``seq_len`` tokens are cut so that all pieces but the first are full.
    ``tokenizer_json`` is read by the caller's process and sent to the executors.
    """
    with open(tokenizer_json, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = byte_bpe_encoder(definition.value), array("I", [end_token]).tobytes()
        for batch in batches:
            keys, rows = batch.column(0), []
            for i, value in enumerate(batch.column(1)):
                ids = encode(value.as_py() or "") + end
                n, at = len(ids) // 4, 0
                for piece in range(-(-n // seq_len)):
                    stop = n - seq_len * (-(-n // seq_len) - piece - 1)
                    part = ids[4 * at:4 * stop]
                    rows.append((i, piece, at, stop - at, crc32(part)) + ((part,) if with_ids else ()))
                    at = stop
            if rows:
                row, *columns = zip(*rows)
                types = [pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                out = [keys.take(pa.array(row)), *(pa.array(c, t) for c, t in zip(columns, types))]
                names = [key, "piece", "start", "length", "ids_crc32"]
                if with_ids:
                    out.append(pa.array([np.frombuffer(p, "<u4") for p in columns[-1]], pa.list_(pa.int64())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(out, names)

    schema = PIECE_SCHEMA.format(key=f"`{key}`", key_type=docs.schema[key].dataType.simpleString())
    return docs.select(key, text).mapInArrow(cut, schema + ", ids array<long>" * with_ids)


def fullest_combination(counts: dict[int, int], room: int) -> Counter:
    """The lengths (with repeats, each at most as often as ``counts`` has it) whose sum is
    the largest that fits in ``room``. Bit ``s`` of a set says that sum ``s`` can be
    reached."""
    mask, reached, steps = (1 << (room + 1)) - 1, 1, []
    for length in sorted((n for n, left in counts.items() if left and n <= room), reverse=True):
        for _ in range(min(counts[length], room // length)):
            wider = (reached | reached << length) & mask
            if wider == reached:
                break
            steps.append((length, reached))
            reached = wider
        if reached >> room:
            break
    total, chosen = reached.bit_length() - 1, Counter()
    for length, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += 1
            total -= length
    return chosen


def plan_sequences(counts: dict[int, int], seq_len: int) -> Iterator[tuple[int, int, int, int, int]]:
    """``(length, first rank, last rank, first sequence, offset)`` rows that give every
    piece, by its rank among those of its length, a sequence and a place in it.

    Each pattern starts from the longest length left and is repeated until one of its
    lengths runs short, so there are a few patterns per length at most, however many
    pieces there are.
    """
    left, used, sequence = dict(counts), Counter(), 0
    while left:
        longest = max(left)
        left[longest] -= 1
        pattern = fullest_combination(left, seq_len - longest)
        left[longest] += 1
        pattern[longest] += 1
        repeats = min(left[n] // k for n, k in pattern.items())
        offset = 0
        for length, k in sorted(pattern.items(), reverse=True):
            for _ in range(k):
                yield length, used[length], used[length] + repeats - 1, sequence, offset
                used[length] += repeats
                offset += length
            left[length] -= k * repeats
            if not left[length]:
                del left[length]
        sequence += repeats


def pack_pieces(pieces: DataFrame, seq_len: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``seq_len``.

    Sequences are gapless from offset 0. Repeated rows are packed one by one; an empty
    table gives an empty table.
    """
    spark = pieces.sparkSession
    pieces = materialize(pieces.drop("sequence_id", "offset").withColumn("_part", F.spark_partition_id()), "pieces")
    counts = materialize(pieces.groupBy("_part", "length").agg(F.count(F.lit(1)).alias("_n")), "piece_counts")
    histogram = {r[0]: r[1] for r in counts.groupBy("length").agg(F.sum("_n")).collect()}
    plan = spark.createDataFrame(pd.DataFrame(plan_sequences(histogram, seq_len), dtype="int64", columns=[
        "length", "_first", "_last", "_sequence", "offset"]), "length long, _first long, _last long, _sequence long, offset long")
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_part", "length", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    own = Window.partitionBy("_part", "length").orderBy(*(c for c in pieces.columns if c not in ("_part", "length")))
    ranked = (pieces.withColumn("_rank", F.row_number().over(own) - 1).join(starts, ["_part", "length"])
              .withColumn("_rank", F.col("_rank") + F.col("_start")))
    return (ranked.join(F.broadcast(plan), (ranked["length"] == plan["length"])
                        & F.col("_rank").between(F.col("_first"), F.col("_last")))
            .drop(plan["length"])
            .withColumn("sequence_id", F.col("_sequence") + F.col("_rank") - F.col("_first"))
            .select(*(c for c in pieces.columns if c != "_part"), "sequence_id", "offset"))


def pack_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """``docs`` packed into sequences of at most 1024 tokens; one row per piece."""
    return pack_pieces(token_pieces(docs, tokenizer_file("byte_bpe_50k.json")))


def pack_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed; one row per piece."""
    return pack_documents(spark, corpus_table(spark, source_dir, "documents"), source_dir)
