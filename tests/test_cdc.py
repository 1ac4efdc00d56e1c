"""Change-data-capture transforms and the replication stream on literal records."""

import json
import os
import tempfile
import threading

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from marquee.catalog import SPECS
from marquee.operators import cdc
from marquee.plans import cdc_jobs

SCHEMA = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
TOPIC = "srv.catalog.{}"


def flat(table, payload, name=None):
    name = name if name is not None else f"srv.catalog.{table}.Value"
    return json.dumps({"schema": {"type": "struct", "name": name}, "payload": payload}).encode()


def event(table, op, after):
    payload = {"before": None, "after": after, "op": op, "ts_ms": 1,
               "source": {"db": "catalog", "table": table}}
    return json.dumps({"schema": {"name": f"srv.catalog.{table}.Envelope"}, "payload": payload}).encode()


# made-up change records covering the dirty cases
RECORDS = [
    ("tbl", 0, flat("tbl", {"id": None, "title": "tt20", "author": None})),        # null key
    ("tbl", 1, event("tbl", "c", {"id": 15, "title": "tt5", "author": "aa5"})),    # full event
    ("tbl", 2, flat("tbl", {"id": 15, "title": "tt6", "author_name": "x"})),       # loose name does not bind
    ("tbl", 3, flat("tbl", {"id": -4, "title": "neg", "author": "a"})),            # negative key
    ("tbl", 4, None),                                                              # tombstone
    ("tbl", 5, flat("tbl", {"id": 16, "title": "t" * 101, "author": "a"})),        # too long
    ("tbl", 6, b'{"schema":{"name":"srv.catalog.tbl.Value"},"payload":{"id":1'),   # broken JSON
    ("tbl", 7, flat("tbl", {"id": 17, "title": "a", "Title": "b"})),               # two fields bind one column
    ("tbl", 8, flat("tbl", {"id": 3000000000, "title": "big"})),                  # beyond 32 bits
    ("tbl", 9, flat("tbl", {"id": 18, "title": "x"}, name="Value")),             # name without dots
    ("movie_detail", 0, flat("movie_detail", {"id": 7, "movieid": "3015582", "IMDb_url": "u", "site_rate": "7.5"})),
    ("movie_detail", 1, flat("movie_detail", {"id": 7, "movieid": "3015582", "IMDb_url": None, "site_rate": "n/a"})),
    ("movie_detail", 2, event("movie_detail", "d", None)),
    ("doulist", 0, flat("doulist", {"id": 1, "doulist_cratedDate": 13396, "collect_num": "12"})),
    ("trick_url", 0, flat("trick_url", {"id": 1, "url": "x"})),
]


def records_df(spark, rows=RECORDS, copies=()):
    data = [(None, v, TOPIC.format(t), 0, o, None) for t, o, v in rows]
    data += [data[i] for i in copies]
    return spark.createDataFrame(data, SCHEMA)


def test_classification_reasons(spark):
    c = cdc.classify_changes(cdc.drop_tombstones(records_df(spark)))
    got = {(r.topic.split(".")[-1], r.offset): r.reason for r in c.collect()}
    assert got[("tbl", 0)] == "null_key"
    assert got[("tbl", 1)] is None
    assert got[("tbl", 3)] == "negative_key"
    assert got[("tbl", 5)] == "too_long"
    assert got[("tbl", 6)] == "bad_json"
    assert got[("tbl", 7)] == "name_clash"
    assert got[("tbl", 8)] == "key_range"
    assert got[("tbl", 9)] == "no_table"
    assert ("tbl", 4) not in got


def test_full_event_unwrap_and_binding(spark):
    c = cdc.classify_changes(cdc.drop_tombstones(records_df(spark))).where(F.col("offset") == 1)
    row = c.where(F.col("topic") == TOPIC.format("tbl")).first()
    assert row.is_full and row.op == "c" and row.source_table == "tbl"
    assert row.fields == {"id": "15", "title": "tt5", "author": "aa5"}


def test_last_write_wins_and_null_overwrites(spark):
    c = cdc.classify_changes(cdc.drop_tombstones(records_df(spark)))
    winners = cdc.latest_by_key(cdc.candidates(c))
    tbl = {r.id: r for r in cdc.typed_table(winners, SPECS["tbl"]).collect()}
    assert tbl[15].title == "tt6" and tbl[15].author is None
    md = cdc.typed_table(winners, SPECS["movie_detail"]).collect()
    assert len(md) == 1 and md[0].IMDb_url is None and md[0].site_rate is None
    dl = cdc.typed_table(winners, SPECS["doulist"]).first()
    assert str(dl.doulist_cratedDate) == "2006-09-05" and dl.collect_num == 12


def test_table_filter_keeps_tombstones_and_drops_excluded(spark):
    kept = cdc.table_filter(records_df(spark)).collect()
    assert any(r.value is None for r in kept)
    assert not any(r.topic.endswith("trick_url") for r in kept)


def _write_log(rows, folder, name):
    table = pa.table({
        "key": pa.array([None] * len(rows), pa.binary()),
        "value": pa.array([v for _, _, v in rows], pa.binary()),
        "topic": [TOPIC.format(t) for t, _, _ in rows],
        "partition": pa.array([0] * len(rows), pa.int32()),
        "offset": pa.array([o for _, o, _ in rows], pa.int64()),
        "timestamp": pa.array([None] * len(rows), pa.timestamp("us", tz="UTC")),
    })
    pq.write_table(table, os.path.join(folder, name))


def _state(job, spark):
    return {t: sorted(tuple(r) for r in job.table(spark, t).drop("created_time", "createdTime").collect())
            for t in SPECS}


def test_batch_queries_on_the_stored_log(spark, tiny):
    upserts = cdc_jobs.upsert_by_key(spark, tiny).collect()
    assert len({(r.table_name, r.id) for r in upserts}) == len(upserts)
    summary = {r.table_name: r for r in cdc_jobs.cdc_replication(spark, tiny).collect()}
    for table, row in summary.items():
        if table in ("doulist", "tbl", "movie_essay"):
            assert row.stored_rows == cdc_jobs.final_table(spark, tiny, table).count()
    assert summary["steaming_record"].stored_rows == 0


def test_json_validity(spark):
    texts = {'{"a": 1}': True, "[1, 2]": True, "5": True, "{'a': 1}": False, '{"a": 1} x': False, '{"a": 1}}': False,
             "1,2": False, '{"a": 1}, "b": 2': False, '{"a"': False, "": False}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", cdc.is_json(F.col("t")).alias("ok")).collect()
    assert {r.t: r.ok for r in rows} == texts


def test_starting_offsets_list_every_partition():
    from marquee.sources import kafka_starting_offsets
    assert kafka_starting_offsets([("a", 0, 5), ("gone", 0, 1)], {"a": 2, "b": 1}) == '{"a": {"0": 5, "1": -2}, "b": {"0": -2}}'
