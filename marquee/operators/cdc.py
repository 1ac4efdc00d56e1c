"""Change-data-capture transforms over topic records.

A change message is UTF-8 JSON ``{"schema": {...}, "payload": {...}}``.
Its table is the second-to-last dotted part of ``schema.name``.  A *flat*
message's payload is the row image; a *full event* (schema name ending in
``.Envelope``) carries ``before, after, source, op, ts_ms`` and its row
image is ``after``.  A NULL value is a tombstone and never deletes a row.

:func:`classify_changes` parses every record once and adds all derived
columns; the other functions select from it.  Every step is a built-in
column expression, so a micro-batch runs as one code-generated stage
until the per-key aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.catalog import SPECS, TABLE_NAMES, TableSpec, normalise
from marquee.functions import (CATALOGUE_ZONE, audit_stamp, epoch_day_to_date, millis_to_instant,
                               utf8_text, wall_time)
from marquee.functions.columns import INT_MAX, INT_MIN

# Databases the capture keeps, and tables it leaves out (as ``db.table``).
KEPT_DATABASES = ("catalog",)
EXCLUDED_TABLES = ("catalog.trick_url", "catalog.steaming_record")

REJECTS = "rejects"
# Reasons a record cannot be stored, in the order they are checked.
REASONS = ("bad_json", "no_table", "name_clash", "null_key", "key_range", "negative_key", "too_long")

_ENVELOPE = "schema struct<name:string>, payload map<string,string>, _corrupt_record string"


def topic_database(topic: Column | str = "topic") -> tuple[Column, Column]:
    """Database and table of a ``<server>.<db>.<table>`` topic; NULL with fewer than three parts."""
    parts = F.split(F.col(topic) if isinstance(topic, str) else topic, "[.]")
    enough = F.size(parts) >= 3
    return F.when(enough, F.get(parts, 1)), F.when(enough, F.get(parts, 2))


def table_filter(records: DataFrame, databases=KEPT_DATABASES, excluded=EXCLUDED_TABLES) -> DataFrame:
    """Keep records of the listed databases, minus the excluded ``db.table`` names (tombstones too)."""
    db, table = topic_database()
    keep = db.isin(list(databases)) & ~F.concat(db, F.lit("."), table).isin(list(excluded))
    return records.where(keep)


def drop_tombstones(records: DataFrame) -> DataFrame:
    """Drop records whose value is NULL; an empty value is kept."""
    return records.where(F.col("value").isNotNull())


# JSON as the standard has it; a key may come twice in an object.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END = "end of record"


def is_json(text: Column) -> Column:
    """Whether a text is exactly one valid JSON value.

    The parser stops after the first value and ignores what follows.  So the
    text is read as the first of two elements, and the second must still be there.
    """
    pair = F.from_json(F.concat(F.lit("["), text, F.lit(f', "{_END}"]')), "array<string>", _STRICT)
    return F.coalesce((F.size(pair) == 2) & (F.get(pair, F.lit(1)) == _END), F.lit(False))


def _table_lookup(target: str = "target") -> Column:
    """For the record's table: normalised field name -> (column name, text limit).

    One small literal map per table, chosen by the table name, so binding a
    field is one short lookup that also yields its length limit.  The
    expression is written as SQL so building it is a single call.
    """
    branches = []
    for spec in SPECS.values():
        pairs = []
        for c in spec.columns:
            limit = str(c.limit) if c.kind == "text" and c.limit else "CAST(NULL AS INT)"
            pairs.append(f"'{normalise(c.name)}', named_struct('name', '{c.name}', 'limit', {limit})")
        branches.append(f"WHEN '{spec.name}' THEN map({', '.join(pairs)})")
    return F.expr(f"CASE {target} {' '.join(branches)} END")


def computed_once(df: DataFrame, **cols: Column) -> DataFrame:
    """Add columns that later steps read many times, evaluated once per row.

    A one-element ``inline`` keeps the optimizer from copying an expensive
    expression (such as a JSON parse) into every place that reads it.
    """
    return df.select("*", F.inline(F.array(F.struct(*[e.alias(n) for n, e in cols.items()]))))


def classify_changes(records: DataFrame, tables: list[str] | None = None) -> DataFrame:
    """Parse, unwrap, route, bind and check every non-tombstone record.

    Adds ``value_text, table_name, payload, ok, is_full, op, source_db,
    source_table, ts_ms, after, deleted, target, fields, clash, id_text,
    id_key, reason, accepted``.

    Each message is parsed once, with its payload read straight into a
    text map; only full events parse their (small) ``after`` and ``source``
    objects again.  ``payload`` as JSON text is a separate expression that
    Spark prunes when a caller does not select it.
    """
    tables = tables or TABLE_NAMES
    text = utf8_text("value")
    df = computed_once(records, value_text=text, valid=is_json(text),
                       _env=F.from_json(text, _ENVELOPE, {"columnNameOfCorruptRecord": "_corrupt_record"}))
    df = df.drop(*[c for c in ("key", "value") if c in records.columns])
    ok = F.col("valid")
    name = F.coalesce("_env.schema.name", F.when(ok, F.get_json_object("value_text", "$.schema.name")))
    pm = F.col("_env.payload")
    is_full = (ok & F.coalesce(name.endswith(".Envelope"), F.lit(False))
               & F.try_element_at(pm, F.lit("op")).isNotNull()
               & F.try_element_at(pm, F.lit("source")).isNotNull())
    df = df.select("*", ok.alias("ok"),
                   F.when(ok, F.try_element_at(F.split(name, "[.]"), F.lit(-2))).alias("table_name"),
                   F.when(ok, F.get_json_object("value_text", "$.payload")).alias("payload"),
                   is_full.alias("is_full"))
    source = F.from_json(F.try_element_at(pm, F.lit("source")), "db string, `table` string")
    df = computed_once(df, _src=F.when(F.col("is_full"), source))
    df = df.select("*",
                   F.when(F.col("is_full"), F.try_element_at(pm, F.lit("op"))).alias("op"),
                   F.col("_src.db").alias("source_db"),
                   F.col("_src.table").alias("source_table"),
                   F.when(F.col("is_full"), F.try_element_at(pm, F.lit("ts_ms")).try_cast("bigint")).alias("ts_ms"),
                   F.when(F.col("is_full"), F.try_element_at(pm, F.lit("after"))).alias("after"),
                   F.when(F.col("ok") & F.col("table_name").isin(tables), F.col("table_name"))
                   .otherwise(F.lit(REJECTS)).alias("target"))
    df = df.withColumn("deleted", F.col("is_full") & (F.col("op") == "d"))
    raw = F.when(F.col("is_full"), F.from_json(F.col("after"), "map<string,string>")).otherwise(pm)
    lookup = _table_lookup("target")
    bound = F.filter(
        F.transform(F.map_entries(raw), lambda e: F.struct(
            F.try_element_at(lookup, F.lower(F.replace(e["key"], F.lit("_"), F.lit("")))).alias("c"),
            e["value"].alias("value"))),
        lambda x: x["c"].isNotNull())
    df = computed_once(df, _bound=F.when(F.col("target") != REJECTS, bound))
    names = F.transform("_bound", lambda x: x["c"]["name"])
    clash = F.size("_bound") != F.size(F.array_distinct(names))
    too_long = F.exists("_bound", lambda x: F.coalesce(F.length(x["value"]) > x["c"]["limit"], F.lit(False)))
    df = df.select("*", F.coalesce(clash, F.lit(False)).alias("clash"),
                   F.coalesce(too_long, F.lit(False)).alias("_too_long"))
    df = computed_once(df, fields=F.when(~F.col("clash"), F.map_from_arrays(
        names, F.transform("_bound", lambda x: x["value"]))))
    df = df.select("*", F.try_element_at(F.col("fields"), F.lit("id")).alias("id_text"))
    int_key = F.col("id_text").rlike(r"^-?[0-9]+\z") & \
        F.col("id_text").try_cast("bigint").between(INT_MIN, INT_MAX)
    text_key = F.col("target") == "steaming_record"
    reason = (F.when(~F.col("ok"), F.lit("bad_json"))
              .when(F.col("target") == REJECTS, F.lit("no_table"))
              .when(F.col("clash"), F.lit("name_clash"))
              .when(F.col("id_text").isNull(), F.lit("null_key"))
              .when(~text_key & ~int_key, F.lit("key_range"))
              .when((F.col("target") == "tbl") & (F.col("id_text").try_cast("bigint") < 0), F.lit("negative_key"))
              .when(F.col("_too_long"), F.lit("too_long")))
    df = computed_once(df, reason=reason)
    df = df.select("*", F.when(F.col("reason").isNull(),
                               F.when(text_key, F.col("id_text"))
                               .otherwise(F.col("id_text").try_cast("int").cast("string"))).alias("id_key"),
                   F.col("reason").isNull().alias("accepted"))
    return df.drop("_env", "_src", "_bound", "_too_long", "valid")


def typed_columns(spec: TableSpec, zone: str = CATALOGUE_ZONE, clock: Column | None = None) -> list[Column]:
    """The table's columns cast from the bound ``fields`` map; bad values become NULL."""
    out = []
    for c in spec.columns:
        v = F.try_element_at(F.col("fields"), F.lit(c.name))
        if c.kind == "int":
            e = v.try_cast("int")
        elif c.kind == "long":
            e = v.try_cast("bigint")
        elif c.kind == "double":
            e = v.try_cast("double")
        elif c.kind == "epoch_day":
            e = epoch_day_to_date(v)
        elif c.kind == "epoch_millis":
            e = wall_time(millis_to_instant(v), zone)
        elif c.kind == "stamp":
            e = audit_stamp(zone, clock)
        elif c.kind == "unset":
            e = F.lit(None).cast("timestamp_ntz")
        else:
            e = v
        out.append(e.alias(c.name))
    return out


def candidates(classified: DataFrame) -> DataFrame:
    """Accepted, non-deleting records routed to a replicated table."""
    return classified.where(F.col("accepted") & ~F.col("deleted") & (F.col("target") != REJECTS))


def latest_by_key(cands: DataFrame) -> DataFrame:
    """Per ``(table_name, id_key)``: the winning record (highest offset, then partition) and the number of candidates.

    ``max_by`` aggregates partially before the shuffle, so a key changed
    millions of times sends one row per task.
    """
    order = F.struct("offset", "partition")
    win = F.max_by(F.struct("partition", "offset", "fields"), order)
    return (cands.groupBy(F.col("target").alias("table_name"), "id_key")
            .agg(win.alias("w"), F.count(F.lit(1)).alias("changes"))
            .select("table_name", "id_key", F.col("w.partition").alias("partition"),
                    F.col("w.offset").alias("offset"), F.col("w.fields").alias("fields"), "changes"))


def typed_table(winners: DataFrame, spec: TableSpec, zone: str = CATALOGUE_ZONE,
                clock: Column | None = None) -> DataFrame:
    """Final rows of one table from its winners, cast to the table's columns."""
    return winners.where(F.col("table_name") == spec.name).select(*typed_columns(spec, zone, clock))
