"""Mixing document sources to target weights.

Every source gets a share of the total size by weight, at most ``max_repeats``
times its own size.  Its documents lie in hashed blocks, which a mix takes in a
permuted order: whole passes over the source first, then as many blocks as the
rest of the target holds, the last one in part.  A splitting tree deals each
source's exact number of blocks out to the output shards: at each node the
blocks of the left half are a multivariate hypergeometric draw.  Each shard
takes its next disjoint run of permuted blocks and shuffles it locally.

Everything is DataFrame work.  What is joined to the documents is one row a
source; a block is bounded by the source's size over ``BLOCKS``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from dimloom.llm.tables import saved

#: Blocks of a source; a power of two, so that an odd multiplier permutes them.
BLOCKS = 4096
#: Words that a shard holds about.
SHARD_SIZE = 16_000_000


def document_size(text: Column) -> Column:
    """The number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def measured(docs: DataFrame, seed: int = 0) -> DataFrame:
    """``docs`` (doc_id, source, text and others) with size, block and ``place``, the document's order in its block."""
    return (docs.withColumn("size", document_size(F.col("text"))).withColumn("place", F.xxhash64(F.lit(seed), "doc_id", "size"))
            .withColumn("block", F.pmod(F.xxhash64("place"), F.lit(BLOCKS))))


def target_sizes(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """source, source_size, target of ``sizes`` (source, source_size).

    Sources in code point order, null last, weigh ``weights`` in turn.  The
    targets sum up to the total size.  None exceeds ``max_repeats`` times its
    source's size; the excess is shared by weight until that holds for all.
    There is one row a source, which one task can order.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(ordered) - 1) % len(weights)
    weighed = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
    # The sources that end at their limit are those with the smallest limit for their weight.
    everything = Window.partitionBy()
    before = Window.orderBy("tightness", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    limited = (weighed.withColumn("limit", F.lit(float(max_repeats)) * F.col("source_size")).withColumn("tightness", F.col("limit") / F.col("weight"))
               .withColumn("total", F.sum("source_size").over(everything).cast("double"))
               .withColumn("limits_before", F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
               .withColumn("weight_left", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
               .withColumn("level", (F.col("total") - F.col("limits_before")) / F.col("weight_left"))
               .withColumn("full", F.col("tightness") <= F.col("level")))
    # The first source below its limit has the level that holds for all of them.
    level = -F.min(F.when(~F.col("full"), F.struct("tightness", -F.col("level")))).over(everything)["col2"]
    return limited.select("source", "source_size", F.when(F.col("full"), F.col("limit")).otherwise(F.col("weight") * level).alias("target"))


def _last_pass(blocks: DataFrame, sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Each source's target with its permutation, the number of blocks it draws, and the cut in the last of them."""
    by_source = Window.partitionBy("source").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    placed = (blocks.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
              .withColumn("position", (F.col("block") * F.col("step") + F.col("shift")) % BLOCKS)
              .withColumn("before", F.coalesce(F.sum("size").over(by_source), F.lit(0))))
    last = saved(placed.filter((F.col("size") > 0) & (F.col("before") < F.col("rest")) & (F.col("before") + F.col("size") >= F.col("rest")))
                 .select("of", F.col("block").alias("last_block"), F.col("position").alias("last_position"), (F.col("rest") - F.col("before")).alias("left")), "mix-last-blocks")
    in_block = Window.partitionBy("of").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    cut = (sized.join(last, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("last_block")))
           .withColumn("before", F.coalesce(F.sum("size").over(in_block), F.lit(0)))
           .filter(F.col("before") + F.col("size") / 2 <= F.col("left")).groupBy("of").agg(F.max("place").alias("cut")))
    ends = last.join(cut.withColumnRenamed("of", "cut_of"), F.col("of").eqNullSafe(F.col("cut_of")), "left").select("of", "last_position", "cut")
    return (targets.join(ends, F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
            .withColumn("quota", F.col("passes") * F.lit(BLOCKS) + F.coalesce(F.col("last_position") + 1, F.lit(0))))


def _hypergeometric(total: Column, good: Column, drawn: Column, uniform: Column) -> Column:
    """How many good ones are among ``drawn`` of ``total``: the quantile ``uniform`` of that distribution.

    The probabilities follow from their ratios, upwards from ten standard
    deviations below the mode to as many above; the rest is below what the sum
    of doubles can hold.
    """
    share = good / F.greatest(total, F.lit(1))
    width = F.ceil(F.lit(10) * F.sqrt(drawn * share * (1 - share)) + 10)
    mode = F.floor((drawn + 1) * (good + 1) / (total + 2))
    low = F.greatest(F.lit(0), drawn - total + good, mode - width).cast("long")
    high = F.least(good, drawn, mode + width).cast("long")
    steps = F.when(high > low, F.sequence(low, high - 1)).otherwise(F.array().cast("array<bigint>"))

    def next_chance(p: Column, k: Column) -> Column:
        return p * ((good - k) * (drawn - k)) / ((k + 1) * (total - good - drawn + k + 1))

    def state(p: Column, reached: Column, count: Column, bound: Column) -> Column:
        return F.struct(p.alias("p"), reached.alias("reached"), count.alias("count"), bound.alias("bound"))

    one, zero = F.lit(1.0), F.lit(0).cast("long")
    everything = F.aggregate(steps, state(one, one, zero, F.lit(0.0)), lambda s, k: state(next_chance(s["p"], k), s["reached"] + next_chance(s["p"], k), zero, F.lit(0.0)),
                             lambda s: s["reached"])
    return low + F.aggregate(steps, state(one, one, zero, everything * uniform),
                             lambda s, k: state(next_chance(s["p"], k), s["reached"] + next_chance(s["p"], k), s["count"] + (s["reached"] < s["bound"]).cast("long"), s["bound"]),
                             lambda s: s["count"])


def split_quotas(quotas: DataFrame, levels: int, seed: int) -> DataFrame:
    """shard and ``quotas`` of the 2 ** ``levels`` shards, from one row whose ``quotas`` lists the blocks of each source.

    Every node halves its blocks; the sources' parts of the left half are drawn
    one after the other, each given those before it.
    """
    def halves(node: Column, blocks: Column) -> Column:
        total = F.aggregate(blocks, F.lit(0).cast("long"), lambda a, b: a + b)
        start = F.struct(total.alias("total"), F.floor((total + node % 2) / 2).alias("drawn"), F.array().cast("array<bigint>").alias("left"))

        def draw(s: Column, good: Column) -> Column:
            uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), node, F.size(s["left"])), 11) / F.lit(float(2**53))
            part = F.element_at(F.transform(F.array(_hypergeometric(s["total"], good, s["drawn"], uniform)), lambda x: x), 1)
            left = F.array_append(s["left"], part)
            return F.struct((s["total"] - good).alias("total"), (s["drawn"] - F.element_at(left, -1)).alias("drawn"), left.alias("left"))
        return F.aggregate(blocks, start, draw, lambda s: s["left"])

    nodes = quotas.select(F.lit(1).cast("long").alias("node"), "quotas")
    for _ in range(levels):
        nodes = nodes.withColumn("left", halves(F.col("node"), F.col("quotas")))
        right = F.zip_with("quotas", "left", lambda a, b: a - b)
        nodes = nodes.select(F.inline(F.array(F.struct((F.col("node") * 2).alias("node"), F.col("left").alias("quotas")),
                                              F.struct((F.col("node") * 2 + 1).alias("node"), right.alias("quotas")))))
    return nodes.select((F.col("node") - 2**levels).cast("int").alias("shard"), "quotas")


def plan_mix(sized: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3, shards: int | None = None, seed: int = 0) -> DataFrame:
    """One row for each source and block of ``sized`` (the small columns of :func:`measured`): where its copies go.

    ``copies`` lists a shard and a cut for each copy; with a cut, only the
    documents up to that ``place`` are taken.  ``shards`` is rounded up to a
    power of two and by default follows from the size.
    """
    blocks = saved(sized.groupBy("source", "block").agg(F.sum("size").alias("size")), "mix-blocks")
    goal = (target_sizes(blocks.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats)
            .withColumn("passes", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0).cast("long"))
            .withColumn("rest", F.greatest(F.lit(0.0), F.col("target") - F.col("passes") * F.col("source_size") - 1e-6))
            .withColumn("step", F.pmod(F.xxhash64(F.lit(seed), F.lit("step"), "source"), F.lit(BLOCKS // 2)) * 2 + 1)
            .withColumn("shift", F.pmod(F.xxhash64(F.lit(seed), F.lit("shift"), "source"), F.lit(BLOCKS))))
    goal = saved(goal, "mix-targets")
    goal = saved(_last_pass(blocks, sized, goal).withColumn("number", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))), "mix-quotas")
    if shards is None:
        shards = 1 + int((goal.agg(F.sum("target")).first()[0] or 0) // SHARD_SIZE)
    quotas = goal.agg(F.transform(F.array_sort(F.collect_list(F.struct("number", "quota"))), lambda x: x["quota"]).alias("quotas"))
    parts = split_quotas(quotas, (shards - 1).bit_length(), seed).select("shard", F.posexplode("quotas").alias("index", "part"))
    runs = parts.withColumn("end", F.sum("part").over(Window.partitionBy("index").orderBy("shard"))).filter("part > 0")
    drawn = (runs.join(goal, F.col("index") + 1 == F.col("number"))
             .select("source", "step", "shift", "quota", "last_position", "cut", "shard", F.explode(F.sequence(F.col("end") - F.col("part"), F.col("end") - 1)).alias("draw")))
    # The multiplier's inverse modulo a power of two: each step doubles the number of right bits, from three.
    inverse = F.col("step")
    for _ in range(2):
        inverse = F.pmod(inverse * (2 - F.col("step") * inverse), F.lit(BLOCKS))
    partial = F.col("last_position").isNotNull() & (F.col("draw") == F.col("quota") - 1)
    copies = (drawn.withColumn("block", F.pmod((F.col("draw") % BLOCKS - F.col("shift")) * inverse, F.lit(BLOCKS)))
              .withColumn("cut", F.when(partial, F.coalesce("cut", F.lit(-2**63))).otherwise(F.lit(2**63 - 1)))
              .groupBy(F.col("source").alias("of"), F.col("block").alias("of_block")).agg(F.array_sort(F.collect_list(F.struct("shard", "cut"))).alias("copies")))
    totals = goal.select(F.col("source").alias("of_source"), "source_size", "target")
    return (blocks.drop("size").join(copies, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("of_block")), "left")
            .join(totals, F.col("source").eqNullSafe(F.col("of_source"))).select("source", "block", "copies", "source_size", "target"))


def place_documents(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Rows of :func:`measured` with source_size, target and ``shards``, the shard of each copy that the mix takes.

    Documents without words count nothing and are in the copies of their block.
    """
    plan = saved(plan, "mix-plan").select(F.col("source").alias("of"), F.col("block").alias("of_block"), "copies", "source_size", "target")
    shards = F.transform(F.filter("copies", lambda c: F.col("place") <= c["cut"]), lambda c: c["shard"])
    return (docs.join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("of_block")), "left")
            .withColumn("shards", F.coalesce(shards, F.array().cast("array<int>"))).drop("of", "of_block", "copies"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3, shards: int | None = None, seed: int = 0) -> DataFrame:
    """The mixed documents with all their columns, one row a copy, shard by shard in a shuffled order.

    Rows without a source form a source of their own.  Null and empty texts
    count nothing and come along with the copies of their block.  Repeated rows
    are documents like others.  Columns may have any name, as each row travels
    as one value.
    """
    rows = docs.select("doc_id", "source", "text", F.struct(*docs.columns).alias("document"))
    sized = saved(measured(rows.drop("document"), seed).drop("text"), "mix-sizes")
    placed = place_documents(measured(rows, seed).drop("text"), plan_mix(sized, weights, max_repeats, shards, seed))
    copies = placed.select("doc_id", "document", F.posexplode("shards").alias("copy", "shard"))
    return copies.repartition("shard").sortWithinPartitions("shard", F.xxhash64(F.lit(seed), "doc_id", "copy")).select("document.*")
