"""Properties of the fact and the dimensions that hold whatever the data."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from dimloom.operators.relational import join_case_insensitive
from dimloom.operators.sequence import overlap_counts
from dimloom.plans import checks, common, dimensions, samples
from dimloom.sources.landing import ingest_raw, read_landing


def test_one_current_row_per_item_and_no_overlaps(spark, sf01):
    fact = common.intervals(spark, sf01)
    assert fact.groupBy("work_item_id").agg(F.count_if("is_current").alias("n")).where("n != 1").count() == 0
    ident = fact.withColumn("_id", F.concat_ws("|", "start_ts", "status_id"))
    overlaps = overlap_counts(ident, "work_item_id", "_id", "start_ts", "end_ts")
    assert overlaps.where("overlaps > 0").count() == 0


def test_dimension_keys_unique_and_versions_healthy(spark, sf01):
    health = {r.dimension: r for r in dimensions.check_open_versions(spark, sf01).collect()}
    for r in health.values():
        assert (r.multi_open, r.no_open, r.overlaps) == (0, 0, 0)
    for dim, key in ((dimensions.work_item_dimension(spark, sf01), "work_item_sk"),
                     (dimensions.employee_dimension(spark, sf01), "staff_sk")):
        assert dim.select(key).distinct().count() == dim.count()


def test_health_check_finds_a_broken_dimension(spark):
    rows = [("a", dt.datetime(2024, 1, 1), None), ("a", dt.datetime(2024, 2, 1), None),
            ("b", dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1))]
    dim = spark.createDataFrame(rows, "k string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    r = dimensions.version_health(dim, "broken", "k").first()
    assert (r.keys, r.versions, r.multi_open, r.no_open, r.overlaps) == (2, 3, 1, 1, 1)


def test_case_insensitive_join_ignores_case_and_trailing_blanks(spark):
    left = spark.createDataFrame([("Service Agent",), ("Léad Reviewer",)], "name string")
    right = spark.createDataFrame([("service agent  ", 1), ("Lead Reviewer", 2)], "role string, id int")
    got = {(r.name, r.id) for r in join_case_insensitive(left, right, "name", "role").collect()}
    assert got == {("Service Agent", 1)}


def test_top_percent_both_ends(spark, sf001):
    ids = read_landing(spark, sf001, "staff_employees").where("staff_id is not null").select("staff_id").distinct()
    all_ids = sorted(r.staff_id for r in ids.collect())
    k = -(-len(all_ids) * 49 // 100)
    low = sorted(r.staff_id for r in samples.top_percent(ids, ["staff_id"], 49).collect())
    high = sorted(r.staff_id for r in samples.top_percent(ids, ["staff_id"], 49, highest=True).collect())
    assert low == all_ids[:k] and high == all_ids[-k:]


def test_ingest_raw_appends_a_conformed_batch(spark):
    root = tempfile.mkdtemp(prefix="run-")
    src = spark.createDataFrame([(7, "Urgent", 9)], "priority_id int, description string, extra int")
    landed = F.lit("2024-01-02 02:00:00").cast("timestamp_ntz")
    ingest_raw(src, root, "priorities", landed)
    back = read_landing(spark, root, "priorities").collect()
    assert [(r.priority_id, r.description) for r in back] == [(7, "Urgent")]


def test_as_of_keys_pick_the_valid_version(spark):
    from dimloom.operators.relational import resolve_as_of
    d = dt.datetime
    dim = spark.createDataFrame([("a", 1, d(2024, 1, 1), d(2024, 2, 1)), ("a", 2, d(2024, 2, 1), None),
                                 ("b", 3, d(2024, 3, 1), None)],
                                "k string, sk long, valid_from timestamp_ntz, valid_to timestamp_ntz")
    rows = spark.createDataFrame([(1, "a", d(2024, 1, 15)), (2, "a", d(2024, 2, 1)), (3, "a", d(2023, 6, 1)),
                                  (4, "b", d(2024, 1, 1)), (5, "c", d(2024, 1, 1))],
                                 "id long, k string, ts timestamp_ntz")
    got = {(r.id, r.sk_out) for r in resolve_as_of(rows, ["id"], "k", "ts", dim, "k", "sk", "sk_out").collect()}
    assert got == {(1, 1), (2, 2), (3, 1), (4, 3), (5, -1)}


def test_legacy_staff_staging(spark):
    from dimloom.plans.dimensions import stage_staff
    d = dt.datetime
    staff = spark.createDataFrame(
        [(5, "Ann", "Lee", "AL", 1, None, 1, d(2020, 1, 1), None, d(2024, 1, 2, 2)),
         (6, "---", None, None, 1, None, 1, d(2020, 1, 1), None, d(2024, 1, 2, 2)),
         (7, "Bo", None, None, 9, None, 1, d(2020, 1, 1), d(2023, 5, 1), d(2024, 1, 2, 2))],
        "staff_id long, forename string, surname string, initials string, role int, image_url string, "
        "location int, start_date timestamp_ntz, end_date timestamp_ntz, landed_at timestamp_ntz")
    roles = spark.createDataFrame([(1, "Clerk")], "role_id int, role string")
    rows = {r.staff_id: r for r in stage_staff(staff, roles, with_manager=True, legacy=True).collect()}
    assert set(rows) == {5, 7}
    assert (rows[5].staff_name, rows[5].role, rows[5].is_active, rows[5].manager_id) == ("Ann Lee", "Clerk", True, 5)
    assert (rows[7].staff_name, rows[7].role, rows[7].is_active) == ("Bo", None, False)
