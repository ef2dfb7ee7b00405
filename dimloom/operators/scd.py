"""Slowly changing dimensions: Type 1 overwrite plus Type 2 versioning.

Two entry points:

* ``replay_landings`` applies every landing of a landing log in order, in
  one pass.  Applying landings one by one would mean one Spark job per
  landing.  But after a landing is applied, the open version of a key holds
  exactly that landing's Type 2 values, so a row opens a new version exactly
  when its Type 2 values differ from the key's previous applied row.  Every
  Type 1 change rewrites every version, so the final Type 1 values are those
  of the key's last applied row.  Both follow from windows over one row per
  (key, landing), whose groups are bounded by the number of landings however
  much data one key holds.
* ``merge_dimension`` merges one staged batch into an existing dimension
  table, as an incremental load does.

Surrogate keys are dense, continue from the largest key in use and are never
reused: versions are numbered in (valid_from, business key) order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimloom.functions.predicates import row_changed
from dimloom.operators.sequence import checkpoint, dealt, dense_keys
from dimloom.specs import DimensionSpec

VALID_FROM, VALID_TO, CURRENT = "valid_from", "valid_to", "is_current"


@dataclass
class ReplayResult:
    dimension: DataFrame
    actions: DataFrame
    conflicts: DataFrame


def batch_conflicts(staged: DataFrame, key: str, landing: str, row: str = "_row") -> DataFrame:
    """Mark keys that carry several distinct rows in one landing.

    ``staged`` holds one row per delivery, with ``row`` a struct of the raw
    columns that tells deliveries apart.  Exact duplicates collapse first, so
    a large group of copies never reaches one task.  Adds ``_conflict`` and
    ``_rows_in_batch``.
    """
    distinct = staged.dropDuplicates([key, landing, row])
    w = Window.partitionBy(key, landing)
    return (distinct.withColumn("_rows_in_batch", F.count(F.lit(1)).over(w))
            .withColumn("_conflict", F.col("_rows_in_batch") > 1))


def _digest(df: DataFrame, row: str) -> Column:
    """128 bits that tell the ``row`` structs of ``df`` apart; hashes pass over NULLs, so these count besides."""
    fields = [F.col(row)[name] for name in df.schema[row].dataType.fieldNames()]
    seen = [*fields, *[f.isNull() for f in fields]]
    return F.struct(*[F.xxhash64(F.lit(seed), *seen).alias(f"h{seed}") for seed in (1, 2)])


def replay_landings(staged: DataFrame, spec: DimensionSpec, landing: str = "landed_at",
                    target: DataFrame | None = None, row: str = "_row") -> ReplayResult:
    """Apply every landing of ``staged`` in ascending ``landing`` order.

    With ``target``, a dimension that earlier landings made, the replay goes on
    from its open versions; its rows keep their surrogate keys and new versions
    take keys above them.

    ``staged`` has the business key, ``landing``, the spec's attributes and a
    ``row`` struct identifying the raw delivery.  Returns the dimension, the
    action taken for each distinct delivery, and the conflicting keys.
    """
    bk = spec.business_key
    # Distinct deliveries feed the dimension, the actions and the conflicts.
    # Raw rows can hold long texts, so only their digests move.
    marked = checkpoint(batch_conflicts(staged.withColumn(row, _digest(staged, row)), bk, landing, row))
    conflicts = (marked.where("_conflict")
                 .groupBy(bk, landing).agg(F.count(F.lit(1)).alias("distinct_rows")))
    applied = marked.where(~F.col("_conflict")).drop(row, "_conflict", "_rows_in_batch")

    # After conflicts are removed a key has at most one row per landing, so a
    # key's group is bounded by the number of landings however hot the key is.
    by_key = Window.partitionBy(bk).orderBy(landing)
    columns = [bk, landing, *spec.attributes]
    scanned = applied.select(*columns, F.lit(False).alias("_held"))
    if target is not None:
        held = target.where(CURRENT).withColumn(landing, F.col(VALID_FROM))
        scanned = scanned.unionByName(held.select(*columns, F.lit(True).alias("_held")))
    scanned = dealt(scanned, marked.count(), bk)
    prev = F.lag(F.struct(F.lit(True).alias("_seen"), *[F.col(c) for c in spec.type2])).over(by_key)
    scanned = scanned.withColumn("_prev", prev).where(~F.col("_held")).drop("_held")
    has_prev = F.col("_prev").isNotNull()
    prev_cols = [F.col(f"_prev.{c}") for c in spec.type2]
    changed = ~has_prev | row_changed([F.col(c) for c in spec.type2], prev_cols) if spec.type2 else ~has_prev
    scanned = scanned.withColumn("_action", F.when(~has_prev, "insert")
                                 .when(changed, "version").otherwise("none")).drop("_prev")

    actions = (marked.where("_conflict").select(bk, landing, F.lit("conflict").alias("action"))
               .unionByName(scanned.select(bk, landing, F.col("_action").alias("action"))))

    versions = scanned.where(F.col("_action") != "none").withColumn(VALID_FROM, F.col(landing)).drop("_action")
    versions = (versions.withColumn(VALID_TO, F.lead(VALID_FROM).over(Window.partitionBy(bk).orderBy(VALID_FROM)))
                .withColumn(CURRENT, F.col(VALID_TO).isNull())
                .drop(landing))
    if spec.type1:
        latest = applied.groupBy(bk).agg(F.max_by(F.struct(*spec.type1), F.col(landing)).alias("_t1"))
        versions = versions.drop(*spec.type1).join(latest, bk).select(
            "*", *[F.col(f"_t1.{c}").alias(c) for c in spec.type1]).drop("_t1")
    last_key = 0 if target is None else target.agg(F.max(spec.surrogate_key)).first()[0] or 0
    cols = [spec.surrogate_key, bk, *spec.attributes, VALID_FROM, VALID_TO, CURRENT]
    dimension = dense_keys(versions, [VALID_FROM, bk], spec.surrogate_key, start=last_key).select(*cols)
    if target is not None:
        closing = dimension.groupBy(bk).agg(F.min(VALID_FROM).alias("_closed_at"))
        kept = target.join(closing, bk, "left").withColumn(VALID_TO, F.coalesce(VALID_TO, "_closed_at"))
        if spec.type1:
            kept = kept.join(latest, bk, "left").withColumns(
                {c: F.when(F.col("_t1").isNotNull(), F.col(f"_t1.{c}")).otherwise(F.col(c)) for c in spec.type1})
        dimension = kept.withColumn(CURRENT, F.col(VALID_TO).isNull()).select(*cols).unionByName(dimension)
    return ReplayResult(dimension, actions, conflicts)


def _empty_like(df: DataFrame) -> DataFrame:
    return df.limit(0)


def merge_dimension(target: DataFrame | None, source: DataFrame, spec: DimensionSpec,
                    as_of: Column) -> tuple[DataFrame, DataFrame]:
    """Merge one staged batch into ``target``; return (new table, actions).

    Source rows with a NULL business key are dropped; exact duplicates count
    once and keys with several distinct rows are left out (reported with
    action ``conflict``).  A key with no version is inserted; a key whose
    open version differs on a Type 2 column has that version closed at
    ``as_of`` and a new one opened; changed Type 1 columns are overwritten on
    every version.  Keys absent from the source are untouched.
    """
    bk, sk = spec.business_key, spec.surrogate_key
    attrs = list(spec.attributes)
    as_of = as_of.cast("timestamp_ntz")
    src = source.where(F.col(bk).isNotNull()).select(bk, *attrs).dropDuplicates()
    w = Window.partitionBy(bk)
    # The staged batch is read by every branch of the merge; materialize it once.
    src = checkpoint(src.withColumn("_n", F.count(F.lit(1)).over(w)))
    conflicts = src.where("_n > 1").select(bk).distinct().withColumn("action", F.lit("conflict"))
    src = src.where("_n = 1").drop("_n")

    if target is None:
        schema_src = src.select(F.lit(None).cast("long").alias(sk), bk, *attrs,
                                F.lit(None).cast("timestamp_ntz").alias(VALID_FROM),
                                F.lit(None).cast("timestamp_ntz").alias(VALID_TO),
                                F.lit(None).cast("boolean").alias(CURRENT))
        target = _empty_like(schema_src)

    tgt_open = target.where(F.col(VALID_TO).isNull()).select(
        bk, *[F.col(c).alias(f"_o_{c}") for c in spec.type2], F.lit(True).alias("_has_open"))
    known = target.select(bk).distinct().withColumn("_known", F.lit(True))
    classified = (src.join(known, bk, "left").join(tgt_open, bk, "left"))
    is_new = F.col("_known").isNull()
    differs = (row_changed([F.col(c) for c in spec.type2], [F.col(f"_o_{c}") for c in spec.type2])
               if spec.type2 else F.lit(False))
    classified = classified.withColumn(
        "action", F.when(is_new, "insert")
        .when(F.col("_has_open").isNull() | differs, "version").otherwise("none"))

    # Type 1: overwrite every version of a key present in the source.
    updated = target
    if spec.type1:
        t1 = src.select(bk, *[F.col(c).alias(f"_n_{c}") for c in spec.type1], F.lit(True).alias("_in_src"))
        updated = updated.join(t1, bk, "left").select(
            *[F.when(F.col("_in_src"), F.col(f"_n_{c}")).otherwise(F.col(c)).alias(c)
              if c in spec.type1 else F.col(c) for c in target.columns])
    # Type 2: close open versions of changed keys.
    closing = classified.where(F.col("action") == "version").select(bk, F.lit(True).alias("_close"))
    updated = updated.join(closing, bk, "left").select(
        *[F.when(F.col("_close") & F.col(VALID_TO).isNull(), as_of).otherwise(F.col(VALID_TO)).alias(VALID_TO)
          if c == VALID_TO else
          (F.when(F.col("_close") & F.col(VALID_TO).isNull(), F.lit(False)).otherwise(F.col(CURRENT)).alias(CURRENT)
           if c == CURRENT else F.col(c)) for c in target.columns])

    inserts = classified.where(F.col("action").isin("insert", "version"))
    max_sk = target.agg(F.max(sk)).first()[0] or 0
    inserts = inserts.withColumn("_order", F.when(F.col("action") == "insert", 0).otherwise(1))
    if inserts.isEmpty():
        inserts = inserts.withColumn(sk, F.lit(None).cast("long"))
    else:
        inserts = dense_keys(inserts, ["_order", bk], sk, start=int(max_sk))
    new_rows = inserts.select(sk, bk, *attrs, as_of.cast("timestamp_ntz").alias(VALID_FROM),
                              F.lit(None).cast("timestamp_ntz").alias(VALID_TO), F.lit(True).alias(CURRENT))
    result = updated.select(*new_rows.columns).unionByName(new_rows)
    actions = classified.select(bk, "action").unionByName(conflicts)
    return result, actions
