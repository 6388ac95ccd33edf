"""Identifying local files against the catalogue, in bulk.

Exact lookups (MD5, CRC32, SHA1) reduce the catalogue to one best row per hash
value first (a map-side-combined ``min`` over the fixed order), then equi-join
the files on the hash; rows without a hash never enter the join.

Fuzzy lookups find, per local file, the catalogue game name with the highest
Jaro-Winkler score against the file's cleaned name, above a threshold:

1. names and queries are de-duplicated;
2. a query equal to a game name scores 1.0 and nothing can beat it (the score
   is 1.0 only for equal strings), so an equi-join settles those at once;
3. every other query is scored against a few names that start like it, two for
   each of some prefix lengths, which gives it a bar to beat;
4. what may still beat the bar is settled exactly on a grid of tasks (see
   ``romcat.operators.fuzzy_tiles``), where a lossless byte-multiset bound
   drops pairs that cannot reach it.

Ties on the best score go to the first catalogue row in the fixed order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from romcat.functions.hashes import content_crc32, content_md5, content_sha1, normalized_hash
from romcat.functions.jaro import jaro_winkler_udf
from romcat.functions.text import clean_filename
from romcat.operators.catalog import ORDER_COLUMNS, order_key
from romcat.operators.fuzzy_tiles import SCORE_DIGITS, best_of_all
from romcat.session import checkpointed, ship_package

HASH_TYPES = ("md5", "crc", "sha1")
DEFAULT_THRESHOLD = 0.6
# Lengths of the beginnings that a query shares with its likely partners.
PREFIXES = (2, 4, 6, 8, 11, 14, 18, 23, 30, 40)
# Lookup output columns (the row fields a caller sees), in order.
LOOKUP_COLUMNS = ["rom_name", "title", "platform", "category", "release_year", "description",
                  "size", "md5", "status", "system"]

_CHECKSUMS = {"crc": content_crc32, "md5": content_md5, "sha1": content_sha1}


def file_hashes(local_files: DataFrame, kinds: tuple[str, ...] = HASH_TYPES) -> DataFrame:
    """path, length and the requested checksums (crc, md5, sha1) of each file.

    Plans that look files up more than once should materialise this small
    table first (write it, or ``checkpoint()`` it), so content is read once;
    asking only for the checksums needed keeps that pass cheap.
    """
    return local_files.select("path", "length", *[_CHECKSUMS[k]("content").alias(k) for k in kinds])


def best_rows_by(catalog: DataFrame, key: Column) -> DataFrame:
    """One row per key value: ``key`` and ``best``, the first catalogue row of
    that key in the fixed order (null and '' keys left out)."""
    keyed = catalog.select(key.alias("key"), order_key().alias("k"))
    keyed = keyed.filter(F.col("key").isNotNull() & (F.col("key") != ""))
    return keyed.groupBy("key").agg(F.min("k").alias("best"))


def _row_fields(prefix: str = "best.") -> dict[str, Column]:
    return {c: F.col(prefix + c) for c in ORDER_COLUMNS}


def hash_matches(files: DataFrame, catalog: DataFrame, hash_type: str = "md5",
                 platform: str | None = None, normalized: bool = False) -> DataFrame:
    """Files with an exact hash match: path, file_hash and ``best``.

    ``files`` has path and a column named after ``hash_type`` holding the
    file's own hash (see ``file_hashes``).  The catalogue is first cut down to
    rows whose hash some file has (a semi-join; Spark broadcasts the file side
    when its size allows), so only matching rows are shuffled for the
    best-row aggregation.
    """
    if hash_type not in HASH_TYPES:
        raise ValueError(f"hash type must be one of {HASH_TYPES}, not {hash_type!r}")
    if platform is not None:
        catalog = catalog.filter(F.col("platform") == platform)
    keyed = files.select("path", F.col(hash_type).alias("file_hash"))
    wanted = keyed.select(F.col("file_hash").alias("key")).distinct()
    key = normalized_hash(hash_type) if normalized else F.col(hash_type)
    rows = catalog.select(key.alias("key"), order_key().alias("k")).join(wanted, "key", "left_semi")
    best = rows.groupBy("key").agg(F.min("k").alias("best"))
    return keyed.join(best, keyed["file_hash"] == best["key"]).select("path", "file_hash", "best")


def hash_lookup(files: DataFrame, catalog: DataFrame, hash_type: str = "md5",
                platform: str | None = None, normalized: bool = False) -> DataFrame:
    """Per local file with a hash match: the chosen row's lookup columns, score 1.0."""
    m = hash_matches(files, catalog, hash_type, platform, normalized)
    extra = [] if hash_type == "md5" else [hash_type]
    fields = _row_fields()
    return m.select(
        "path", *[fields[c].alias(c) for c in LOOKUP_COLUMNS + extra], F.lit(1.0).alias("score")
    )


def _beginnings(text: str) -> Column:
    """The lower-cased beginnings of a text, one row each."""
    lengths = F.filter(F.array(*map(F.lit, PREFIXES)), lambda n: n <= F.length(text))
    return F.explode(F.transform(lengths, lambda n: F.lower(F.substring(F.col(text), F.lit(1), n)))).alias("beginning")


def _likely_pairs(queries: DataFrame, names: DataFrame) -> DataFrame:
    """A few names that start like each query: the first and the last of each
    beginning, so no beginning is a hot key however many names have it."""
    ends = names.select("game_name", _beginnings("game_name")).groupBy("beginning").agg(
        F.array(F.min("game_name"), F.max("game_name")).alias("ends")
    )
    met = queries.select("query", _beginnings("query")).join(ends, "beginning")
    return met.select("query", F.explode("ends").alias("game_name")).distinct()


def fuzzy_name_matches(queries: DataFrame, names: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                       slack: float = 0.0) -> DataFrame:
    """Best game names per distinct query: query, game_name, score.

    ``queries`` holds distinct query texts, ``names`` distinct game names.
    Every name reaching the query's best score (above ``threshold``) is
    returned, so ties can be broken on catalogue order by the caller.
    ``slack`` > 0 gives the approximate variant.
    """
    spark = queries.sparkSession
    ship_package(spark)
    exact = queries.join(names, queries["query"] == names["game_name"]).select(
        "query", "game_name", F.lit(1.0).alias("score")
    )
    exact = exact.filter(F.col("score") > threshold)
    rest = queries.join(exact.select("query"), "query", "left_anti")
    jw = jaro_winkler_udf()
    blocked = checkpointed(
        _likely_pairs(rest, names).select("query", "game_name", F.round(jw("game_name", "query"), SCORE_DIGITS).alias("score"))
        .filter(F.col("score") > threshold)
    )
    bars = blocked.groupBy("query").agg(F.max("score").alias("bar"))
    pending = rest.join(bars, "query", "left")
    if slack > 0:
        # No score exceeds 1.0, so a bar within ``slack`` of it is already good enough.
        pending = pending.filter(F.col("bar").isNull() | (F.col("bar") < 1.0 - slack))
    tiles = best_of_all(checkpointed(pending), names, threshold, slack)
    found = exact.unionByName(blocked).unionByName(tiles)
    per_query = Window.partitionBy("query")
    return (
        found.withColumn("top", F.max("score").over(per_query))
        .filter(F.col("score") == F.col("top"))
        .select("query", "game_name", "score")
        .distinct()
    )


def fuzzy_matches(files: DataFrame, catalog: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                  platform: str | None = None, slack: float = 0.0) -> DataFrame:
    """Per local file with a fuzzy match: path, score and ``best`` (chosen row)."""
    if platform is not None:
        catalog = catalog.filter(F.col("platform") == platform)
    # One best row per distinct name, written once: several plan branches use it.
    name_rows = checkpointed(best_rows_by(catalog.filter(F.col("game_name").isNotNull()), F.col("game_name")))
    files = files.select("path", clean_filename("path").alias("query"))
    queries = files.select("query").distinct()
    names = name_rows.select(F.col("key").alias("game_name"))
    winners = fuzzy_name_matches(queries, names, threshold, slack)
    chosen = (
        winners.join(name_rows, winners["game_name"] == name_rows["key"])
        .groupBy("query")
        .agg(F.min(F.struct("best", "score")).alias("w"))
        .select("query", F.col("w.best").alias("best"), F.col("w.score").alias("score"))
    )
    return files.join(chosen, "query").select("path", "score", "best")


def fuzzy_lookup(files: DataFrame, catalog: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                 platform: str | None = None) -> DataFrame:
    """Per file (column path): the best fuzzy row's lookup columns and its score."""
    m = fuzzy_matches(files, catalog, threshold, platform)
    fields = _row_fields()
    return m.select("path", *[fields[c].alias(c) for c in LOOKUP_COLUMNS], "score")


def fuzzy_lookup_approx(files: DataFrame, catalog: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                        slack: float = 0.05) -> DataFrame:
    """Approximate best fuzzy match: pairs that could beat the best known score
    by less than ``slack`` are not scored, so a returned score is exact and at
    most ``slack`` below the best."""
    m = fuzzy_matches(files, catalog, threshold, None, slack)
    return m.select("path", F.col("best.game_name").alias("game_name"),
                    F.col("best.rom_name").alias("rom_name"), F.col("best.platform").alias("platform"),
                    "score")


RESOLVE_COLUMNS = ["dat_filename", "game_name", "rom_name", "title", "platform", "size", "md5"]


def resolve(hashes: DataFrame, catalog: DataFrame, threshold: float = DEFAULT_THRESHOLD,
            platform: str | None = None, hash_type: str = "md5") -> DataFrame:
    """Every file resolved: hash match first, else fuzzy name match, else none.

    ``hashes`` is the output of ``file_hashes``.  Columns: path, length,
    file_md5, file_crc, match_type, score and ``best`` (null for none).  Fuzzy
    scoring runs only for files without a match by ``hash_type`` (md5, crc or sha1).
    """
    by_hash = hash_matches(hashes, catalog, hash_type, platform).select(
        "path", F.lit("hash").alias("match_type"), F.lit(1.0).alias("score"), "best"
    )
    unresolved = hashes.select("path").join(by_hash.select("path"), "path", "left_anti")
    by_name = fuzzy_matches(unresolved, catalog, threshold, platform).select(
        "path", F.lit("fuzzy").alias("match_type"), "score", "best"
    )
    base = hashes.select("path", "length", F.col("md5").alias("file_md5"), F.col("crc").alias("file_crc"))
    out = base.join(by_hash.unionByName(by_name), "path", "left")
    return out.withColumn("match_type", F.coalesce("match_type", F.lit("none")))


def resolve_hybrid(hashes: DataFrame, catalog: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                   hash_type: str = "md5") -> DataFrame:
    """Per file: match_type, the chosen row's identifying columns and score."""
    r = resolve(hashes, catalog, threshold, hash_type=hash_type)
    fields = _row_fields()
    return r.select("path", "match_type", *[fields[c].alias(c) for c in RESOLVE_COLUMNS], "score")


def check_hash_types(hash_types: tuple[str, ...]) -> None:
    """Refuse an empty list and unknown hash types."""
    if not hash_types or not set(hash_types) <= set(HASH_TYPES):
        raise ValueError(f"hash types must be some of {HASH_TYPES}, not {hash_types!r}")


def resolve_any_hash(hashes: DataFrame, catalog: DataFrame, hash_types: tuple[str, ...] = ("sha1", "md5", "crc"),
                     threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per file: the lookup columns of the first of ``hash_types`` that the
    catalogue knows, else of the most similar name; ``match_type`` says which
    ('fuzzy' for a name, 'none' for neither)."""
    check_hash_types(hash_types)
    found = None
    for rank, kind in enumerate(hash_types):
        one = hash_matches(hashes, catalog, kind).select(
            "path", F.struct(F.lit(rank).alias("rank"), F.lit(kind).alias("match_type"), "best").alias("m")
        )
        found = one if found is None else found.unionByName(one)
    by_hash = checkpointed(found.groupBy("path").agg(F.min("m").alias("m"))).select(
        "path", "m.match_type", F.lit(1.0).alias("score"), "m.best"
    )
    by_name = fuzzy_matches(hashes.join(by_hash, "path", "left_anti"), catalog, threshold).select(
        "path", F.lit("fuzzy").alias("match_type"), "score", "best"
    )
    fields = _row_fields()
    return hashes.select("path").join(by_hash.unionByName(by_name), "path", "left").select(
        "path", F.coalesce("match_type", F.lit("none")).alias("match_type"),
        *[fields[c].alias(c) for c in LOOKUP_COLUMNS], "score",
    )
