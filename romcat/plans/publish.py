"""Publishing a staged catalogue: clean rows for lookups, unusable ones set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from romcat.functions.hashes import normalized_hash
from romcat.functions.text import py_strip
from romcat.schema import CATALOG_COLUMNS

HEX_DIGITS = {"crc": 8, "md5": 32, "sha1": 40}


def publish_catalogue(catalog: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write ``published`` and ``quarantine`` tables below ``folder``; returns both.

    Names and hashes lose surrounding white space, hashes their letter case,
    and empty texts become null; equal rows appear once.  A row without any
    hash, or with one of the wrong form, goes to the quarantine as stored, with
    a ``reason``.
    """
    clean = {c: normalized_hash(c) for c in HEX_DIGITS} | {"rom_name": F.nullif(py_strip("rom_name"), F.lit(""))}
    no_hash = F.coalesce(*[clean[c] for c in HEX_DIGITS]).isNull()
    reason = F.when(no_hash, "no hash")
    for name, digits in HEX_DIGITS.items():
        reason = reason.when(~clean[name].rlike(rf"\A[0-9a-f]{{{digits}}}\z"), f"malformed {name}")
    stored = catalog.select(*CATALOG_COLUMNS)
    usable = stored.filter(reason.isNull()).withColumns(clean).distinct()
    usable.write.parquet(f"{folder}/published")
    stored.withColumn("reason", reason).filter("reason is not null").write.parquet(f"{folder}/quarantine")
    read = catalog.sparkSession.read
    return read.parquet(f"{folder}/published"), read.parquet(f"{folder}/quarantine")
