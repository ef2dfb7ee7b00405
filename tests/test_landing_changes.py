"""Jobs follow what the landing folder holds."""

import datetime as dt
import os
import shutil

from pyspark.sql import functions as F

from dimloom.plans import calendar, reports
from dimloom.sources.landing import LANDING_SCHEMAS, ingest_raw, read_landing


def test_reports_see_rows_that_land_later(spark, sf001, tmp_path):
    root = str(tmp_path / "landings")
    os.mkdir(root)
    for name in os.listdir(sf001):
        # Without the mode of the source, which can be read-only.
        if name.removesuffix(".parquet") in LANDING_SCHEMAS and name != "state_history.parquet":
            shutil.copyfile(f"{sf001}/{name}", f"{root}/{name}")
    history = read_landing(spark, sf001, "state_history")
    early = F.col("work_item_id") % 2 == 0
    ingest_raw(history.where(early), root, "state_history", F.col("landed_at"))
    before = reports.status_counts_on_day(spark, root).agg(F.sum("items")).first()[0]
    ingest_raw(history.where(~early), root, "state_history", F.col("landed_at"))
    after = {tuple(r) for r in reports.status_counts_on_day(spark, root).collect()}
    assert after == {tuple(r) for r in reports.status_counts_on_day(spark, sf001).collect()}
    assert sum(r[2] for r in after) > before


def test_date_dimension_ends_in_2050_whatever_the_data_hold(spark, tmp_path):
    rows = [(k, 1, 1, 1, dt.datetime(2023, 1, 1), end, 0, dt.datetime(2023, 1, 2)) for k, end in enumerate([dt.datetime(2060, 5, 1), dt.datetime(9999, 12, 31)])]
    spark.createDataFrame(rows, LANDING_SCHEMAS["state_history"]).write.parquet(str(tmp_path / "state_history.parquet"))
    dim = calendar.build_date_dimension(spark, str(tmp_path))
    assert dim.count() == 29_585
    assert dim.where("date_key = -1").count() == 1
