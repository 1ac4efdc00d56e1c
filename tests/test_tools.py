"""Table DDL from the specs, stream preview and progress, row count."""

import os
import tempfile

from marquee.catalog import SPECS, create_tables, table_ddl
from marquee.operators import cdc
from marquee.sources import topic_file_stream
from marquee.streaming.tools import preview_stream, query_progress
from tests.test_cdc import RECORDS, _write_log, records_df


def test_tables_created_from_specs_take_replicated_rows(spark):
    location = tempfile.mkdtemp(prefix="tables-")
    names = create_tables(spark, location, prefix="t_")
    assert set(names) == {f"t_{n}" for n in SPECS}
    assert "`IMDb_url` STRING" in table_ddl(SPECS["movie_detail"], location)
    winners = cdc.latest_by_key(cdc.candidates(cdc.classify_changes(cdc.drop_tombstones(records_df(spark)))))
    cdc.typed_table(winners, SPECS["tbl"]).write.insertInto("t_tbl")
    assert {r.id for r in spark.table("t_tbl").collect()} == {15}
    assert spark.table("t_movie_detail").columns == SPECS["movie_detail"].names


def test_preview_is_bounded_and_progress_is_reported(spark):
    folder = tempfile.mkdtemp(prefix="topic-")
    _write_log(RECORDS, folder, "a.parquet")
    seen = []
    query = preview_stream(topic_file_stream(spark, folder), rows=3, sink=lambda b, r: seen.append(b),
                           checkpoint=os.path.join(tempfile.mkdtemp(), "ck"), available_now=True)
    query.awaitTermination()
    assert len(seen) == 3
    progress = query_progress(spark, query).collect()
    assert progress and sum(p.input_rows for p in progress) == len(RECORDS)
