"""Tokenizing review and comment text, and stop-word removal.

Tokenizing rules (per text, never across two texts):

* the text is lower-cased and scanned left to right;
* a maximal run of non-Han letters is one term;
* in a maximal run of Han characters, the longest dictionary term starting
  at the current position is emitted and skipped; without one, the two
  characters starting there are emitted (when both lie in the run) and the
  scan moves one character;
* everything else separates terms, and terms shorter than two characters
  are dropped.

Runs are found and segmented inside an Arrow UDF: the greedy scan is
sequential within a run, which Spark's built-in expressions cannot express
without quadratic array copies.  A text's terms take many times its own
memory as Python strings, so a batch is scanned a few texts at a time.  The
dictionary travels as a broadcast variable after a size check.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.session import SMALL_TABLE_ROWS

# Han runs, and runs of letters that are not Han.
_RUNS = regex.compile(r"(\p{Han}+)|([\p{L}--\p{Han}]+)", regex.V1)

MIN_TERM_CHARS = 2
_TERMS = pa.list_(pa.string())
# Texts whose terms a task holds as Python strings at once.
TEXTS_AT_ONCE = 64
# Largest user dictionary shipped to every task.
MAX_DICTIONARY_TERMS = 2_000_000


def _scan(text: str, longest_at) -> list[str]:
    """The tokenizing scan; ``longest_at(run, i, pos)`` gives the dictionary match size at a Han position."""
    out: list[str] = []
    for m in _RUNS.finditer(text.lower()):
        latin = m.group(2)
        if latin is not None:
            if len(latin) >= MIN_TERM_CHARS:
                out.append(latin)
            continue
        run, start = m.group(1), m.start(1)
        n, i = len(run), 0
        while i < n:
            hit = longest_at(run, i, start + i)
            if hit:
                if hit >= MIN_TERM_CHARS:
                    out.append(run[i:i + hit])
                i += hit
            else:
                if i + 1 < n:
                    out.append(run[i:i + 2])
                i += 1
    return out


def segment(text: str, dictionary: frozenset[str], longest: int) -> list[str]:
    """Terms of one text, in emission order (see the module rules)."""
    def longest_at(run, i, pos):
        for size in range(min(longest, len(run) - i), 0, -1):
            if run[i:i + size] in dictionary:
                return size
        return 0
    return _scan(text, longest_at)


def segment_with_matches(text: str, matches: dict[int, int]) -> list[str]:
    """Terms of one text given the longest dictionary match size at each Han position."""
    return _scan(text, lambda run, i, pos: matches.get(pos, 0))


def han_candidates(text: str, longest: int) -> list[tuple[int, int, str]]:
    """``(position, size, substring)`` for every substring of a Han run up to ``longest`` characters."""
    out = []
    for m in _RUNS.finditer(text.lower()):
        run = m.group(1)
        if run is None:
            continue
        start, n = m.start(1), len(run)
        for i in range(n):
            for size in range(1, min(longest, n - i) + 1):
                out.append((start + i, size, run[i:i + size]))
    return out


def dictionary_terms(user_terms: DataFrame) -> DataFrame:
    """Dictionary entries trimmed and lower-cased, blanks dropped, each once."""
    return (user_terms.select(F.lower(F.trim(F.col("term"))).alias("term"))
            .where(F.length("term") > 0).distinct())


def _broadcast_dictionary(spark: SparkSession, terms: DataFrame | None):
    if terms is None:
        return spark.sparkContext.broadcast((frozenset(), 0))
    words = frozenset(r.term for r in terms.toLocalIterator())
    longest = max((len(w) for w in words), default=0)
    return spark.sparkContext.broadcast((words, longest))


def scan_in_slices(columns: tuple[pa.Array, ...], scan: Callable[..., list], result: pa.DataType) -> Iterator[pa.Array]:
    """``scan`` of every row of a batch (NULL text gives an empty list), ``TEXTS_AT_ONCE`` rows an array."""
    for start in range(0, len(columns[0]), TEXTS_AT_ONCE):
        rows = zip(*[c.slice(start, TEXTS_AT_ONCE).to_pylist() for c in columns])
        yield pa.array([scan(*row) if row[0] is not None else [] for row in rows], result)


def term_array(spark: SparkSession, text: Column, user_terms: DataFrame | None = None) -> Column:
    """Array of the terms of ``text`` with a broadcast dictionary (NULL text gives an empty array)."""
    terms = dictionary_terms(user_terms) if user_terms is not None else None
    shared = _broadcast_dictionary(spark, terms)

    @F.arrow_udf(T.ArrayType(T.StringType()))
    def terms_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words, longest = shared.value
        for texts in batches:
            yield from scan_in_slices((texts,), lambda t: segment(t, words, longest), _TERMS)

    return terms_of(text)


_SUBSTRINGS = pa.list_(pa.struct([("pos", pa.int32()), ("size", pa.int32()), ("sub", pa.string())]))
_CANDIDATES = T.ArrayType(T.StructType([T.StructField("pos", T.IntegerType()),
                                        T.StructField("size", T.IntegerType()),
                                        T.StructField("sub", T.StringType())]))


def _tokenize_with_join(spark: SparkSession, texts: DataFrame, terms: DataFrame, text_col: str,
                        keep: tuple[str, ...]) -> DataFrame:
    """Tokenizing for dictionaries too large to broadcast.

    Every substring of every Han run (up to the longest dictionary term) is
    joined with the dictionary in a shuffle join; the longest match per
    position is gathered per text (bounded by the text's length) and the
    scan then reads those matches.  Texts are written once with an id so
    the id survives recomputation.
    """
    from marquee.session import work_dir

    longest = terms.agg(F.max(F.length("term"))).first()[0] or 0
    path = work_dir(spark, "tokenize") + "/texts"
    texts.select(*keep, F.col(text_col).alias("_text")) \
        .withColumn("_tid", F.monotonically_increasing_id()).write.parquet(path)
    stored = spark.read.parquet(path)

    @F.arrow_udf(_CANDIDATES)
    def candidates(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from scan_in_slices((texts,), lambda t: han_candidates(t, longest), _SUBSTRINGS)

    cands = stored.select("_tid", F.inline(candidates("_text")))
    hits = (cands.join(terms.withColumnRenamed("term", "sub"), "sub")
            .groupBy("_tid", "pos").agg(F.max("size").alias("size"))
            .groupBy("_tid").agg(F.map_from_entries(F.collect_list(F.struct("pos", "size"))).alias("_hits")))

    @F.arrow_udf(T.ArrayType(T.StringType()))
    def terms_of(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for columns in batches:
            yield from scan_in_slices(columns, lambda t, found: segment_with_matches(t, dict(found or ())), _TERMS)

    return (stored.join(hits, "_tid", "left")
            .select(*keep, F.posexplode(terms_of("_text", "_hits")).alias("pos", "term")))


def spread(df: DataFrame) -> DataFrame:
    """Give a small input at least one partition per core before Python work.

    Large inputs already arrive in many file splits and are left alone.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def tokenize(spark: SparkSession, texts: DataFrame, user_terms: DataFrame | None = None,
             text_col: str = "text", keep: tuple[str, ...] = (),
             max_broadcast_terms: int = MAX_DICTIONARY_TERMS) -> DataFrame:
    """One row per term: the ``keep`` columns, ``pos`` (0-based emission order) and ``term``.

    A dictionary of at most ``max_broadcast_terms`` entries is broadcast;
    a larger one is matched with a shuffle join instead.
    """
    if user_terms is not None:
        terms = dictionary_terms(user_terms)
        if terms.count() > max_broadcast_terms:
            return _tokenize_with_join(spark, spread(texts), terms, text_col, keep)
    return (spread(texts).select(*keep, F.posexplode(term_array(spark, F.col(text_col), user_terms))
                         .alias("pos", "term")))


def stop_list(stop_terms: DataFrame, extra: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Stop entries trimmed and lower-cased, blank ones dropped, each once; callers may add words."""
    base = stop_terms.select(F.lower(F.trim(F.col("term"))).alias("term"))
    if extra:
        spark = stop_terms.sparkSession
        base = base.unionByName(spark.createDataFrame([(w,) for w in extra], "term string")
                                .select(F.lower(F.trim("term")).alias("term")))
    return base.where(F.length("term") > 0).distinct()


def remove_stopwords(tokens: DataFrame, stops: DataFrame) -> DataFrame:
    """Drop terms on the stop list.  The list is a small lookup, broadcast when its size allows."""
    n = stops.count()
    side = F.broadcast(stops) if n <= SMALL_TABLE_ROWS else stops
    return tokens.join(side, "term", "left_anti")


def joined_terms(kept: DataFrame, key: list[str], sep: str = "|") -> DataFrame:
    """Per text: surviving terms in position order joined by ``sep``, and their number."""
    return (kept.groupBy(*key)
            .agg(F.expr(f"listagg(term, '{sep}') WITHIN GROUP (ORDER BY pos)").alias("terms"),
                 F.count(F.lit(1)).alias("kept")))
