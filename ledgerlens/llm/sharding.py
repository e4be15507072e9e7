"""A uniform shuffle of all rows into shards of exact size.

How many rows each input partition sends to each shard is drawn first: in a uniform
shuffle these counts follow the multivariate hypergeometric distribution. Each partition
then permutes its rows and deals them out by those counts, and each shard permutes what
it received. No global sort is needed, and no shard is ever in one task.

The draw needs the sizes of partitions and shards only. It is made in two steps, for
groups of partitions and then, in parallel, for the partitions of each group.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import corpus_table, materialize

SHARDS = 8
#: Rows of a shard that one task permutes, on average.
CHUNK_ROWS = 500_000


def uniform(*keys: Column) -> Column:
    """A number from 0 (included) to 1, fixed by its keys."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) * F.lit(2.0 ** -53)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to a value that is computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def log_factorial(n: Column) -> Column:
    """ln(n!) by Stirling's series from n + 9 on, to about ten digits."""
    return let(n.cast("double") + 9, lambda x: (
        (x - 0.5) * F.ln(x) - x + 0.9189385332046727 + 1 / (12 * x) - 1 / (360 * x * x * x)
        - F.ln((x - 1) * (x - 2) * (x - 3) * (x - 4)) - F.ln((x - 5) * (x - 6) * (x - 7) * (x - 8))))


def hypergeometric(good: Column, bad: Column, sample: Column, u: Column) -> Column:
    """How many of ``sample`` rows drawn from ``good + bad`` are good, by inverting the
    distribution at ``u``. Outcomes are tried from the likeliest outwards, as far as nine
    standard deviations."""
    def from_mode(v: Column) -> Column:
        g, b, n, mode = v["g"], v["b"], v["n"], v["mode"]

        def choose(a: Column, k: Column) -> Column:
            return log_factorial(a) - log_factorial(k) - log_factorial(a - k)

        def step(acc: Column, i: Column) -> Column:
            up, down = mode + i - 1, mode - i + 1
            more = acc["up"] * (g - up) * (n - up) / F.greatest((up + 1) * (b - n + up + 1), F.lit(1.0))
            less = acc["down"] * down * (b - n + down) / F.greatest((g - down + 1) * (n - down + 1), F.lit(1.0))
            return let(F.struct(more.alias("up"), less.alias("down")), lambda p: F.struct(
                (acc["left"] - p["up"] - p["down"]).alias("left"), p["up"].alias("up"), p["down"].alias("down"),
                F.when(acc["found"] >= 0, acc["found"]).when(acc["left"] < p["up"], up + 1)
                .when(acc["left"] < p["up"] + p["down"], down - 1).otherwise(F.lit(-1.0)).alias("found")))

        peak = F.exp(choose(g, mode) + choose(b, n - mode) - choose(g + b, n))
        spread = F.sqrt(n * g * b * (g + b - n) / F.greatest((g + b) * (g + b) * (g + b - 1), F.lit(1.0)))
        return let(peak, lambda top: F.aggregate(
            F.sequence(F.lit(1), (F.ceil(9 * spread) + 9).cast("int")),
            F.struct((v["u"] - top).alias("left"), top.alias("up"), top.alias("down"),
                     F.when(v["u"] < top, mode).otherwise(F.lit(-1.0)).alias("found")),
            step, lambda acc: F.when(acc["found"] >= 0, acc["found"]).otherwise(mode).cast("long")))

    given = F.struct(good.cast("double").alias("g"), bad.cast("double").alias("b"), sample.cast("double").alias("n"),
                     u.alias("u"))
    return let(given, lambda v: let(F.struct(
        v["g"].alias("g"), v["b"].alias("b"), v["n"].alias("n"), v["u"].alias("u"),
        F.floor((v["n"] + 1) * (v["g"] + 1) / (v["g"] + v["b"] + 2)).cast("double").alias("mode")), from_mode))


def deal(sizes: Column, rooms: Column, shards: int, *seed: Column) -> Column:
    """Exact random counts for ``sizes``, an array of ``(id, n)``, into ``shards`` shards
    with the given ``rooms``: an array of ``(id, counts)`` whose rows add up to the sizes
    and whose columns add up to the rooms."""
    def one_source(acc: Column, source: Column) -> Column:
        def one_shard(inner: Column, s: Column) -> Column:
            room = acc["rooms"][s]
            rest = inner["rest"] - room
            take = hypergeometric(room, rest, inner["left"], uniform(*seed, source["id"], s))
            return let(take, lambda k: F.struct((inner["left"] - k).alias("left"), rest.alias("rest"),
                                                F.concat(inner["counts"], F.array(k)).alias("counts")))

        whole = F.aggregate(acc["rooms"], F.lit(0).cast("long"), lambda a, b: a + b)
        counts = F.aggregate(
            F.sequence(F.lit(0), F.lit(shards - 1)),
            F.struct(source["n"].alias("left"), whole.alias("rest"), F.array().cast("array<long>").alias("counts")),
            one_shard, lambda inner: inner["counts"])
        return let(counts, lambda c: F.struct(
            F.zip_with(acc["rooms"], c, lambda room, taken: room - taken).alias("rooms"),
            F.concat(acc["out"], F.array(F.struct(source["id"].alias("id"), c.alias("counts")))).alias("out")))

    none = F.array().cast("array<struct<id:int,counts:array<bigint>>>")
    return F.aggregate(sizes, F.struct(rooms.alias("rooms"), none.alias("out")), one_source, lambda acc: acc["out"])


def communication_matrix(sizes: DataFrame, shards: int, seed: int) -> DataFrame:
    """For ``sizes``, one ``(part, n)`` row per input partition: how many of its rows go to
    each shard, as ``(part, counts)``. Shard sizes differ by one at most."""
    total = sizes.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("parts"))
    width = F.ceil(F.sqrt(F.col("parts"))).cast("int")
    grouped = (sizes.crossJoin(F.broadcast(total.select(width.alias("width"))))
               .groupBy((F.col("part") % F.col("width")).alias("group"))
               .agg(F.sum("n").alias("n"), F.sort_array(F.collect_list(F.struct(F.col("part").alias("id"), "n"))).alias("parts")))
    rooms = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: (
        F.floor(F.col("n") / shards) + F.when(s < F.col("n") % shards, 1).otherwise(0)).cast("long"))
    groups = grouped.agg(F.sum("n").alias("n"), F.sort_array(F.collect_list(
        F.struct(F.col("group").alias("id"), "n"))).alias("groups"))
    first = groups.select(F.explode(deal(F.col("groups"), rooms, shards, F.lit(seed), F.lit("groups"))).alias("g"))
    return (grouped.join(first.select(F.col("g.id").alias("group"), F.col("g.counts").alias("rooms")), "group")
            .select(F.explode(deal(F.col("parts"), F.col("rooms"), shards, F.lit(seed), F.lit("parts"))).alias("p"))
            .select(F.col("p.id").alias("part"), F.col("p.counts").alias("counts")))


def shuffle_into_shards(rows: DataFrame, shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """Add ``shard`` and ``slot`` (gapless from 0) to every row.

    All arrangements are equally likely, equal rows are placed one by one, and an empty
    table stays empty. The arrangement depends on the seed and the input partitions. Input
    columns named ``shard`` or ``slot`` are replaced.
    """
    columns = [c for c in rows.columns if c not in ("shard", "slot")]
    rows = materialize(rows.select(*columns, F.spark_partition_id().alias("_part"),
                                   F.monotonically_increasing_id().alias("_row")), "shard_input")
    sizes = rows.groupBy(F.col("_part").alias("part")).agg(F.count(F.lit(1)).alias("n"))
    matrix = materialize(communication_matrix(sizes, shards, seed), "shard_matrix")
    last = F.transform(F.sequence(F.lit(1), F.lit(shards)), lambda k: F.aggregate(
        F.slice("counts", F.lit(1), k), F.lit(0).cast("long"), lambda a, b: a + b))
    permuted = Window.partitionBy("_part").orderBy(F.xxhash64(F.lit(seed), F.lit("deal"), "_row"), "_row")
    dealt = (rows.withColumn("_rank", F.row_number().over(permuted))
             .join(F.broadcast(matrix.select(F.col("part").alias("_part"), last.alias("_last"))), "_part")
             .withColumn("shard", F.size(F.filter("_last", lambda end: end < F.col("_rank")))))
    chunks = max(1, rows.count() // (shards * CHUNK_ROWS))
    key = uniform(F.lit(seed), F.lit("order"), F.col("_row"))
    dealt = materialize(dealt.select(*columns, "_row", "shard", F.floor(key * chunks).alias("_chunk")), "shard_rows")
    before = Window.partitionBy("shard").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy("shard", "_chunk").agg(F.count(F.lit(1)).alias("_n"))
              .select("shard", "_chunk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    own = Window.partitionBy("shard", "_chunk").orderBy(key, "_row")
    return (dealt.withColumn("_place", F.row_number().over(own) - 1).join(starts, ["shard", "_chunk"])
            .select(*columns, "shard", (F.col("_start") + F.col("_place")).alias("slot")))


def shard_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in eight shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    docs = corpus_table(spark, source_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shuffle_into_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
