"""Mixing sources to target sizes, as fixed-length blocks of words.

The documents of a source, in a pseudorandom order, form one long stream of words that is cut into
blocks. The mix has as many slots of a source as its target needs. Each slot draws its output
shard, which makes the sources' counts in a shard multinomial, and a pseudorandom permutation
of the block numbers says which block fills it, so that no block comes twice before all have come
once. Slots and blocks are joined by source and block number. Everything follows from hashes, so a
rerun gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .words import pieces, words

BLOCK_WORDS, SHARDS, SEED = 1024, 64, 17
#: Rounds of the permutation, documents of a bucket (about), and slots made by one row.
ROUNDS, BUCKET_ROWS, SLOTS = 24, 2000, 4096


def share_out(sizes: DataFrame, total: float, most: float) -> DataFrame:
    """``sizes`` (``source_size`` and ``weight`` of each source) with ``target``: ``total`` times the
    sum of the sizes, shared by weight, but at most ``most`` times a source's size; what is
    above goes to the others by weight.

    The common level of target per weight is found in one pass: with the sources in the order in
    which a rising level fills them, it is the largest quotient of what is left and the weights left.
    """
    cap = F.col("source_size") * float(most)
    order = Window.orderBy(cap / F.col("weight"), "source_key")
    left = F.lit(float(total)) * F.sum("source_size").over(Window.partitionBy()) - F.coalesce(
        F.sum(cap).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = left / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    return sizes.withColumn("_level", level).withColumn("_level", F.max("_level").over(Window.partitionBy())).withColumn(
        "target", F.greatest(F.least(cap, F.col("_level") * F.col("weight")), F.lit(0.0))).drop("_level")


def permuted(i: Column, n: Column, key: Column) -> Column:
    """Where a pseudorandom permutation of 0..n-1 (a swap-or-not shuffle) puts ``i``."""
    def round_(x: Column, r: Column) -> Column:
        other = F.pmod(F.xxhash64(key, r) - x, n)
        return F.when(F.pmod(F.xxhash64(key, r, F.greatest(x, other)), F.lit(2)) == 0, other).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), i, round_)


def slots(targets: DataFrame, block_words: int = BLOCK_WORDS, shards: int = SHARDS) -> DataFrame:
    """(source_key, block, round, shard, take): the blocks of the mix and how many of their words
    count. Only the last slot of a source takes less than its block."""
    b = F.lit(block_words)
    rounds = targets.where("source_size > 0 and target >= 0.5").withColumn("_words", F.round("target").cast("long")).withColumn(
        "round", F.explode(F.sequence(F.lit(0).cast("long"), F.expr("(_words - 1) div source_size"))))
    rounds = rounds.withColumn("_words", F.least("source_size", F.col("_words") - F.col("round") * F.col("source_size")))
    groups = rounds.withColumn("_from", F.explode(F.sequence(
        F.lit(0).cast("long"), F.floor((F.col("_words") - 1) / b), F.lit(SLOTS).cast("long"))))
    # Few rows that each become thousands: with a number given, adaptive execution leaves them in separate tasks.
    tasks = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = groups.repartition(tasks, "source_key", "_from")
    each = groups.withColumn("slot", F.explode(F.sequence("_from", F.least(
        F.col("_from") + SLOTS - 1, F.floor((F.col("_words") - 1) / b)))))
    full = F.floor(F.col("source_size") / b)  # the incomplete last block comes last in every round
    key = F.xxhash64(F.lit(SEED), "source_key", "round")
    return each.select(
        "source_key", F.when(F.col("slot") < full, permuted(F.col("slot"), full, key)).otherwise(F.col("slot")).alias("block"),
        "round", F.pmod(F.xxhash64(key, "slot"), F.lit(shards)).alias("shard"),
        F.least(b.cast("long"), F.col("_words") - F.col("slot") * b).alias("take"))


def mix(docs: DataFrame, weight: Column, total: float = 1.0, most: float = 2.0, block_words: int = BLOCK_WORDS,
        shards: int = SHARDS, texts: bool = True) -> DataFrame:
    """The parts of documents that make up a mix of the sources by weight.

    ``weight`` is a positive column of the number ``source_number`` (the place of a source in code
    point order, from 0, NULL last). The result has the columns of ``docs`` and

    * ``size``, ``source_size`` and ``target``: words of the document, of its source, and of its source in the mix;
    * ``document``: a number of the document's own (ids may repeat);
    * ``shard``, ``round``, ``first_word``, ``taken``: a part's shard, how often the source came before,
      its first word in the document, and its words;
    * ``part``: the text of the part (NULL unless ``texts``, which saves cutting them where only counts matter).

    Documents (and parts of them) that the mix leaves out have one row with ``taken`` 0, as have documents
    without words. Columns of these names in ``docs`` are replaced.
    """
    own = ("size", "source_size", "target", "document", "shard", "round", "first_word", "taken", "part")
    kept = [c for c in docs.columns if c not in own]
    buckets = max(1, docs.count() // BUCKET_ROWS)
    order = F.xxhash64(F.lit(SEED), "doc_id", "text")
    d = docs.select(*kept, F.size(words("text")).cast("long").alias("size"), order.alias("_order"),
                    F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key")).withColumn(
        "_bucket", F.pmod("_order", F.lit(buckets)))
    # Counts only: a row for each source and bucket.
    sums = d.groupBy("source_key", "_bucket").agg(F.sum("size").alias("n"), F.first("source").alias("source")).checkpoint()
    sizes = sums.groupBy("source_key").agg(F.sum("n").alias("source_size"), F.first("source").alias("source")).withColumn(
        "source_number", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    targets = share_out(sizes.withColumn("weight", weight.cast("double")), total, most).select(
        "source_key", "source_size", "target").checkpoint()
    before = F.sum("n").over(Window.partitionBy("source_key").orderBy("_bucket")) - F.col("n")
    starts = sums.withColumn("_before", before).join(targets, "source_key").select(
        "source_key", "_bucket", "_before", "source_size", "target")

    bucket = Window.partitionBy("source_key", "_bucket").orderBy("_order", "doc_id", "size")
    # ``starts`` grows with the documents, so it is not broadcast; the window needs the join's shuffle anyway.
    packed = d.join(starts.hint("merge"), ["source_key", "_bucket"]).withColumns({
        "_at": F.col("_before") + F.sum("size").over(bucket.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"),
        "_row": F.row_number().over(bucket)}).withColumn("document", F.xxhash64("source_key", "_bucket", "_row"))
    b = F.lit(block_words).cast("long")
    # Documents without words match no block; their numbers are spread so that they do not meet in one task.
    last = F.floor((F.col("_at") + F.col("size") - 1) / b)
    blocks = F.when(F.col("size") > 0, F.sequence(F.floor(F.col("_at") / b), last)).otherwise(
        F.array(-1 - F.pmod("document", F.lit(1 << 20))))
    first = lambda block: F.greatest(block * b - F.col("_at"), F.lit(0))
    end = lambda block: F.greatest(F.least((block + 1) * b - F.col("_at"), F.col("size")), F.lit(0))

    def cut_up(found: Column) -> Column:
        return F.transform(blocks, lambda block: F.struct(block.alias("block"), F.array_join(F.slice(
            found, (first(block) + 1).cast("int"), (end(block) - first(block)).cast("int")), "").alias("part")))

    # A document of many blocks is split into words once, and each block takes its slice.
    several = F.get(F.transform(F.array(pieces("text")), cut_up), F.lit(0))
    one = F.transform(blocks, lambda block: F.struct(block.alias("block"), F.col("text").alias("part")))
    none = F.transform(blocks, lambda block: F.struct(block.alias("block"), F.lit(None).cast("string").alias("part")))
    cut = packed.withColumn("_cut", F.explode(F.when(F.size(blocks) > 1, several).otherwise(one) if texts else none))
    cut = cut.withColumns({"block": F.col("_cut.block"), "part": F.col("_cut.part")}).drop("_cut")
    cut = cut.withColumns({"first_word": first(F.col("block")), "_end": end(F.col("block"))})
    # Slots grow with the documents too, though the rows they are made from look small enough to broadcast.
    mixed = cut.join(slots(targets, block_words, shards).hint("merge"), ["source_key", "block"], "left")
    taken = F.least("_end", F.col("block") * b + F.col("take") - F.col("_at")) - F.col("first_word")
    mixed = mixed.withColumn("taken", F.when(F.col("take").isNull(), 0).otherwise(F.greatest(taken, F.lit(0))))
    part = F.when(F.col("taken") == F.col("_end") - F.col("first_word"), F.col("part")).when(
        F.col("taken") > 0, F.array_join(F.slice(pieces("part"), F.lit(1), F.col("taken").cast("int")), ""))
    return mixed.withColumn("part", part).select(*kept, *own)
