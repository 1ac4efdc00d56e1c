"""Catalogue tables that are filled, emptied and filled again from a change log."""

from pyspark.sql import functions as F

from marquee.operators import cdc
from marquee.plans import cdc_jobs
from marquee.session import work_dir
from marquee.streaming.tables import OFFSETS, CatalogueTables
from tests.test_cdc import records_df


def test_counts_hold_and_a_second_replay_changes_nothing(spark, odd):
    expected = {r.table_name: r["count"] for r in cdc_jobs.upsert_by_key(spark, odd).groupBy("table_name").count().collect()}
    rows = cdc_jobs.create_and_reset_tables(spark, odd).collect()
    assert {r.table_name: (r.filled_rows, r.reset_rows, r.replayed_rows) for r in rows} == \
        {t: (n, 0, n) for t, n in expected.items()}


def test_applying_in_parts_equals_applying_at_once(spark, odd):
    log = cdc_jobs.deliveries(spark, odd)
    tables = CatalogueTables(spark, "catalogue_in_parts", work_dir(spark, "parts"))
    tables.create()
    middle = log.agg(F.percentile_approx("offset", 0.5)).first()[0]
    tables.apply(log.where(F.col("offset") < middle))
    tables.create()  # changes nothing
    tables.apply(log)
    tables.apply(log)
    for table in ("movie_detail", "tbl", "steaming_record"):
        got = spark.table(tables.name(table)).drop("created_time", "createdTime")
        want = cdc_jobs.final_table(spark, odd, table).drop("created_time", "createdTime")
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    tables.empty()
    assert spark.table(tables.name(OFFSETS)).isEmpty() and spark.table(tables.name("tbl")).columns == ["id", "title", "author"]


def test_repeated_json_keys_are_valid(spark):
    # made-up records: one field twice in the payload, then a name twice in the schema
    records = [("tbl", 0, b'{"schema":{"name":"srv.catalog.tbl.Value"},"payload":{"id":1,"title":"a","title":"b"}}'),
               ("tbl", 1, b'{"schema":{"type":"x","type":"struct","name":"srv.catalog.tbl.Value"},"payload":{"id":2,"title":"c"}}')]
    rows = {r.offset: r for r in cdc.classify_changes(records_df(spark, records)).collect()}
    assert [(rows[o].ok, rows[o].table_name, rows[o].reason) for o in (0, 1)] == [(True, "tbl", "name_clash"), (True, "tbl", None)]


def test_only_whole_json_values_are_valid(spark):
    good = ['1', 'null', '"a"', '{"a":{"b":[1,{"c":null}]}}', ' [] ', '{"a":1,"a":2}', '{"a":"\\u00e9 \\n"}', '-1.5e3']
    bad = ['', ' ', '1,2', '{"a":1', '1] [2', '1}', '{"a":1}{"b":2}', "{'a':1}", '{a:1}', 'NaN', '01', '"a\nb"', 'x', '[1,]', None]
    df = spark.createDataFrame([(t,) for t in good + bad], "t string").select("t", cdc.is_json(F.col("t")).alias("ok"))
    assert [r.t for r in df.collect() if r.ok] == good
