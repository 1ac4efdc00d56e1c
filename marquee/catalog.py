"""Specs of the eight replicated catalogue tables.

A spec lists each column with its kind and, for text, its character limit.
Kinds: ``int``, ``long``, ``double``, ``text``, ``epoch_day`` (days since
1970-01-01 stored as a date), ``epoch_millis`` (stored as catalogue wall
time) and ``stamp`` (set to the write time on every write) or ``unset``
(never written).  The key column comes first.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Column:
    name: str
    kind: str
    limit: int | None = None


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    text_key: bool = False          # key is text (no 32-bit range check)
    unsigned_key: bool = False      # key must not be negative

    @property
    def key(self) -> str:
        return self.columns[0].name

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def text_limits(self) -> list[tuple[str, int]]:
        return [(c.name, c.limit) for c in self.columns if c.kind == "text" and c.limit]


def _t(name: str, limit: int) -> Column:
    return Column(name, "text", limit)


def _c(name: str, kind: str) -> Column:
    return Column(name, kind)


AUDIT = (_c("created_time", "stamp"), _c("updated_time", "unset"))

DOULIST = TableSpec("doulist", (
    _c("id", "int"), _t("movieid", 16), _t("doulist_url", 128), _t("doulist_name", 128),
    _t("doulist_intr", 1024), _t("user_name", 32), _t("user_url", 128),
    _c("collect_num", "int"), _c("recommend_num", "int"), _c("movie_num", "int"),
    _c("doulist_cratedDate", "epoch_day"), _c("doulist_updatedDate", "epoch_day"),
) + AUDIT)

DOULIST_MOVIE_DETAIL = TableSpec("doulist_movie_detail", (
    _c("id", "int"), _t("movieid", 16), _t("doulist_url", 128),
) + AUDIT)

FILM_CRITICS = TableSpec("film_critics", (
    _c("id", "int"), _t("movieid", 16), _t("film_critics_url", 128), _t("title", 64),
    _t("user_name", 128), _t("user_url", 128), _c("comment_rate", "double"),
    _c("comment_time", "epoch_day"), _c("useless_num", "int"), _c("useful_num", "int"),
    _c("like_num", "int"), _c("recommend_num", "int"), _t("review", 128),
) + AUDIT)

MOVIE_BASE_INFO = TableSpec("movie_base_info", (
    _c("id", "int"), _t("movieid", 16), _t("movie_name", 64), _c("view_date", "epoch_day"),
    _c("personal_rate", "int"), _t("personal_tags", 64), _t("intro", 1024), _t("isViewed", 1),
) + AUDIT)


def _also_like() -> tuple[Column, ...]:
    cols: list[Column] = []
    for n in range(1, 11):
        cols += [_t(f"also_like_{n}_name", 64), _t(f"also_like_{n}_url", 128)]
    return tuple(cols)


MOVIE_DETAIL = TableSpec("movie_detail", (
    _c("id", "int"), _t("movieid", 16), _t("movie_url", 128), _t("movie_name", 64),
    _t("director", 128), _t("writers", 128), _t("stars", 512), _t("genres", 32),
    _t("country", 128), _t("official_site", 64), _t("language", 32), _t("release_date", 128),
    _t("also_known_as", 128), _t("runtime", 32), _t("IMDb_url", 64), _c("site_rate", "double"),
    _c("rate_num", "int"), _t("star_5", 8), _t("star_4", 8), _t("star_3", 8), _t("star_2", 8),
    _t("star_1", 8), _t("comparison_1", 64), _t("comparison_2", 64), _t("tags", 128),
    _t("storyline", 1024),
) + _also_like() + (
    _t("essay_collect_url", 128), _t("film_critics_url", 128), _t("doulists_url", 128),
    _c("viewed_num", "int"), _c("want_to_view_num", "int"), _t("image_url", 128),
) + AUDIT)

MOVIE_ESSAY = TableSpec("movie_essay", (
    _c("id", "int"), _t("movieid", 16), _t("user_name", 32), _t("user_url", 128),
    _t("comment", 512), _t("comment_rate", 8), _c("comment_time", "epoch_day"),
) + AUDIT)

TBL = TableSpec("tbl", (
    _c("id", "int"), _t("title", 100), _t("author", 40),
), unsigned_key=True)

STEAMING_RECORD = TableSpec("steaming_record", (
    _t("id", 32), _c("startTime", "epoch_millis"), _c("endTime", "epoch_millis"),
    _c("recordCount", "long"), _t("recordType", 16), _t("batchRecordId", 32),
    _c("createdTime", "stamp"), _c("updatedTime", "unset"),
), text_key=True)

SPECS: dict[str, TableSpec] = {s.name: s for s in (
    DOULIST, DOULIST_MOVIE_DETAIL, FILM_CRITICS, MOVIE_BASE_INFO, MOVIE_DETAIL, MOVIE_ESSAY,
    TBL, STEAMING_RECORD)}

# The replicated tables, in the order the replication reports them.
TABLE_NAMES = list(SPECS)


def normalise(name: str) -> str:
    """Loose field-name form: lower case without underscores (``IMDb_url`` -> ``imdburl``)."""
    return name.lower().replace("_", "")


_SQL_TYPES = {"int": "INT", "long": "BIGINT", "double": "DOUBLE", "text": "STRING", "epoch_day": "DATE",
              "epoch_millis": "TIMESTAMP_NTZ", "stamp": "TIMESTAMP_NTZ", "unset": "TIMESTAMP_NTZ"}


def column_ddl(spec: TableSpec) -> str:
    """The columns of a table as a ``CREATE TABLE`` statement lists them."""
    return ", ".join(f"`{c.name}` {_SQL_TYPES[c.kind]}" for c in spec.columns)


def table_ddl(spec: TableSpec, location: str, prefix: str = "") -> str:
    """``CREATE TABLE`` statement for a replicated table stored as Parquet at ``location``."""
    return (f"CREATE TABLE IF NOT EXISTS {prefix}{spec.name} ({column_ddl(spec)}) USING parquet "
            f"LOCATION '{location.rstrip('/')}/{spec.name}'")


def create_tables(spark, location: str, prefix: str = "") -> list[str]:
    """Register the eight replicated tables in the session catalog; returns their names."""
    for spec in SPECS.values():
        spark.sql(table_ddl(spec, location, prefix))
    return [f"{prefix}{name}" for name in SPECS]
