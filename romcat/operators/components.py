"""Games linked through shared ROMs, grouped into connected sets.

A game is a distinct (dat_filename, game_name); games sharing a normalised MD5
are linked.  Each MD5 links its games to the least of them, so a ROM that many
games share adds one edge a game, not one a pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from romcat.functions.hashes import normalized_hash
from romcat.operators.connected import connected_components


def game_groups(catalog: DataFrame) -> DataFrame:
    """One row per game with its group representative and the group size."""
    games = catalog.filter(F.col("game_name").isNotNull()).select(
        F.struct("dat_filename", "game_name").alias("game"), normalized_hash("md5").alias("md5n")
    )
    holds = games.filter(F.col("md5n").isNotNull()).distinct()
    first = holds.groupBy("md5n").agg(F.min("game").alias("first"))
    components = connected_components(holds.join(first, "md5n").select("game", "first"))
    labels = (
        games.select("game")
        .distinct()
        .join(components.withColumnRenamed("node", "game"), "game", "left")
        .select("game", F.coalesce("component", "game").alias("label"))
    )
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(
        F.col("game.dat_filename").alias("dat_filename"),
        F.col("game.game_name").alias("game_name"),
        F.col("label.dat_filename").alias("group_dat_filename"),
        F.col("label.game_name").alias("group_game_name"),
        "size",
    )
