"""Mix sources of documents to target weights, in blocks of a fixed number of words.

The words of a source, document after document, are cut into blocks. An output shard draws for
each of its slots which source fills it, so its counts per source are one multinomial draw. The
slots of a source are numbered through all shards; for each pass over the source, a pseudorandom
permutation maps these numbers to blocks, and slots and blocks are joined by block index.

All steps are DataFrame functions. Draws and permutations are hashes of a seed and of the slot,
so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelgrid.llm.order import numbered_groups, running_totals
from parcelgrid.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Words of a block, and slots of an output shard.
BLOCK_WORDS, SHARD_SLOTS = 128, 1024
#: Slots that one task maps to blocks.
TASK_SLOTS = 100_000
#: Rounds of the permutation; each moves about half of the blocks.
ROUNDS = 24
#: The range of a draw is divided into at least so many cells, with few sources in each.
CELLS = 1024


def share_targets(sources: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Add ``target``: the words that the mix takes from each source.

    ``sources`` has ``size`` (words) and a positive ``weight``. The sources share ``share`` times
    the words of all by weight, but none gives more than ``most`` times its own; what is above is
    shared again among the others until none is above. ``share`` must not exceed ``most``.
    """
    limit, amount, full = F.col("size") * most, 0.0, -1
    while True:
        above = F.col("weight") * amount > limit
        sums = sources.agg(
            F.sum("size").alias("size"),
            F.coalesce(F.sum(F.when(above, F.col("size"))), F.lit(0)).alias("full_size"),
            F.sum(F.when(~above, F.col("weight"))).alias("weight"),
            F.count_if(above).alias("full"),
        ).first()
        if sums["full"] == full or not sums["weight"]:
            return sources.withColumn("target", F.least(limit, F.col("weight") * amount))
        full, amount = sums["full"], (share * sums["size"] - most * sums["full_size"]) / sums["weight"]


def permute(index: Column, size: Column, *key: Column) -> Column:
    """Map 0, ..., ``size`` - 1 one to one onto themselves, in another way for each ``key``.

    In each round, every index has one partner, and a hash of the pair decides whether the two
    change places.
    """

    def swap(at: Column, turn: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(*key, turn), size) - at, size)
        changes = F.xxhash64(turn, *key, F.greatest(at, partner)) % 2 == 0
        return F.when(changes, partner).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), index, swap)


@dataclass
class Mix:
    """``sources`` with their sizes, targets and blocks; ``documents`` with their place in the
    source; and the output ``slots`` with the block that fills each."""

    sources: DataFrame
    documents: DataFrame
    slots: DataFrame
    block_words: int


def _draw(sources: DataFrame, slots: int, shard_slots: int, seed: int) -> DataFrame:
    """How many slots of each shard go to each source: ``shard``, ``group_id``, ``drawn``."""
    spark = sources.sparkSession
    width = -(-slots // max(CELLS, sources.count())) or 1
    ends = running_totals(sources.withColumn("_all", F.lit(0)), "_all", ["group_id"], {"begin": "quota"})
    last = F.col("begin") + F.col("quota") - 1
    cells = ends.filter(F.col("quota") > 0).select(
        "group_id", "begin", last.alias("last"),
        F.explode(F.sequence(F.floor(F.col("begin") / width), F.floor(last / width))).alias("cell"),
    )
    drawn = F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(slots))
    throws = spark.range(slots).select(F.floor(F.col("id") / shard_slots).alias("shard"), drawn.alias("at"))
    return (
        throws.withColumn("cell", F.floor(F.col("at") / width))
        .join(cells, "cell")
        .filter(F.col("at").between(F.col("begin"), F.col("last")))
        .groupBy("shard", "group_id")
        .agg(F.count(F.lit(1)).alias("drawn"))
    )


def _fill(sources: DataFrame, shard_slots: int, seed: int) -> DataFrame:
    """One row per output slot: ``shard``, ``group_id``, ``number`` within the source and ``block``.

    A source gets exactly ``quota`` slots: draws beyond it stay empty, and what the draws lack is
    spread over the shards at random.
    """
    slots = sources.agg(F.coalesce(F.sum("quota"), F.lit(0))).first()[0]
    counts = stored(_draw(sources, slots, shard_slots, seed), "mix-draws")
    quotas = sources.select("group_id", "quota", "blocks")
    numbered = running_totals(counts, "group_id", ["shard"], {"first": "drawn"}).join(quotas, "group_id")
    numbered = numbered.filter(F.col("first") < F.col("quota"))
    until = F.least(F.col("first") + F.col("drawn"), "quota") - 1
    numbers = F.explode(F.sequence("first", until)).alias("number")
    taken = numbered.select("shard", "group_id", "blocks", numbers)
    total = counts.groupBy("group_id").agg(F.sum("drawn").alias("drawn"))
    short = quotas.join(total, "group_id", "left").withColumn("drawn", F.coalesce("drawn", F.lit(0)))
    short = short.filter(F.col("drawn") < F.col("quota"))
    short = short.select("group_id", "blocks", F.explode(F.sequence("drawn", F.col("quota") - 1)).alias("number"))
    anywhere = F.pmod(F.xxhash64(F.lit(seed), "group_id", "number"), F.lit(-(-slots // shard_slots) or 1))
    every = taken.unionByName(short.withColumn("shard", anywhere))
    # A few counts make many slots, so the slots are dealt again before the work on each.
    every = every.repartition(slots // TASK_SLOTS + 1, "group_id", "number")
    turn = F.floor(F.col("number") / F.col("blocks"))
    block = permute(F.col("number") % F.col("blocks"), F.col("blocks"), F.lit(seed), F.col("group_id"), turn)
    return every.select("shard", "group_id", "number", block.alias("block"))


def mix(
    documents: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    block_words: int = BLOCK_WORDS,
    shard_slots: int = SHARD_SLOTS,
    seed: int = 17,
) -> Mix:
    """Choose the blocks of a mix of ``documents`` (``doc_id``, ``source``, ``text``).

    Sources in code point order, null last, have the ``weights`` in turn; see ``share_targets`` for
    the words that each gives. A word is a run of characters other than white space; null and
    empty texts have none. Repeated rows count each, and no document is taken more than ``most``
    times where that is a whole number.
    """
    sized = documents.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    sized = stored(sized, "mix-sizes")
    words = sized.groupBy(F.col("source").alias("_name")).agg(F.sum("size").alias("size"))
    named = numbered_groups(sized, "source", nulls_first=False)
    turn = F.array(*[F.lit(float(w)) for w in weights])[(F.col("group_id") % len(weights)).cast("int")]
    known = stored(
        named.join(words, F.col("source").eqNullSafe(F.col("_name"))).select("source", "group_id", "size", turn.alias("weight")),
        "mix-sources",
    )
    blocks = F.ceil(F.col("size") / block_words)
    quota = F.when(F.col("size") > 0, F.round(blocks * F.col("target") / F.col("size"))).otherwise(0).cast("long")
    sources = share_targets(known, share, most).select("*", blocks.alias("blocks"), quota.alias("quota"))
    groups = sources.select(F.col("source").alias("_name"), "group_id")
    placed = sized.join(groups, F.col("source").eqNullSafe(F.col("_name"))).drop("_name", "source")
    placed = running_totals(placed, "group_id", ["doc_id"], {"start": "size", "row": "*"})
    return Mix(sources, stored(placed, "mix-documents"), _fill(sources, shard_slots, seed), block_words)


def spans(mixed: Mix) -> DataFrame:
    """The mixed words: ``shard``, the source's ``group_id`` and slot ``number``, and the document's
    ``doc_id``, ``row`` in the source, ``first_word`` (from 0) and ``n_words``."""
    size, start = mixed.block_words, F.col("start")
    last = F.floor((start + F.col("size") - 1) / size)
    pieces = mixed.documents.filter(F.col("size") > 0).select(
        "group_id", "doc_id", "row", "start", "size", F.explode(F.sequence(F.floor(start / size), last)).alias("block")
    )
    first = F.greatest(F.col("block") * size - start, F.lit(0))
    until = F.least(F.col("size"), (F.col("block") + 1) * size - start)
    return mixed.slots.join(pieces, ["group_id", "block"]).select(
        "shard", "group_id", "number", "doc_id", "row", first.alias("first_word"), (until - first).alias("n_words")
    )


def span_texts(found: DataFrame, documents: DataFrame) -> DataFrame:
    """Add to each span its ``text``, the words joined by single spaces. Needs unique ``doc_id``."""
    words = F.regexp_extract_all("text", F.lit(f"({WORD})"), F.lit(1))
    cut = F.slice(words, (F.col("first_word") + 1).cast("int"), F.col("n_words").cast("int"))
    return found.join(documents.select("doc_id", "text"), "doc_id").withColumn("text", F.array_join(cut, " "))


def words_taken(mixed: Mix) -> DataFrame:
    """One row per document: ``doc_id``, ``size`` in words, ``source_size``, its source's ``target``
    and ``taken``, the words that the mix takes from it, repeats counted."""
    place = ["group_id", "row"]
    taken = spans(mixed).groupBy(*place).agg(F.sum("n_words").alias("taken"))
    about = mixed.sources.select("group_id", F.col("size").alias("source_size"), "target")
    return (
        mixed.documents.join(taken, place, "left")
        .join(about, "group_id")
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
    )


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """The words that a mix of all sources takes from each document."""
    return words_taken(mix(spark.read.parquet(f"{root}/documents.parquet")))
