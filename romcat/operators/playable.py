"""One working version of each game, out of the dumps that a collection holds whole."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from romcat.functions.hashes import content_md5, normalized_hash
from romcat.functions.quality import is_verified
from romcat.session import checkpointed

GAME = ["platform", "title"]
DUMP = [*GAME, "dat_filename", "game_name"]
BAD_STATUSES = ("baddump", "nodump")


def playable_set(catalog: DataFrame, local_files: DataFrame) -> DataFrame:
    """The files to copy for one complete dump per game.

    A dump is complete if some local file holds each of its ROMs by MD5.  Of a
    game's complete dumps the best has no bad ROM, then a verified one, then
    the least game name and catalogue file.  Unnamed games are left out.
    """
    held = local_files.select("path", content_md5("content").alias("md5")).groupBy("md5").agg(F.min("path").alias("path"))
    roms = catalog.filter(F.col("game_name").isNotNull() & (F.col("title") != "Unknown")).select(
        *DUMP, "rom_name", normalized_hash("md5").alias("md5"),
        F.coalesce(F.col("status").isin(*BAD_STATUSES), F.lit(False)).alias("bad"), is_verified().alias("verified"),
    ).distinct()
    # ROMs without a hash get keys that no file has, so they spread over all tasks.
    spread = F.concat(F.lit("~"), F.xxhash64(*DUMP, "rom_name").cast("string"))
    found = checkpointed(roms.withColumn("md5", F.coalesce("md5", spread)).join(held, "md5", "left"))
    dumps = found.groupBy(*DUMP).agg(
        F.min(F.col("path").isNotNull()).alias("complete"), F.max("bad").alias("bad"), F.max("verified").alias("verified")
    )
    best = dumps.filter("complete").groupBy(*GAME).agg(
        F.min(F.struct("bad", (~F.col("verified")).alias("unverified"), "game_name", "dat_filename")).alias("best")
    ).select(*GAME, "best.game_name", "best.dat_filename")
    return found.join(best, DUMP, "left_semi").select(*GAME, "dat_filename", "game_name", "rom_name", "md5", "path").distinct()
