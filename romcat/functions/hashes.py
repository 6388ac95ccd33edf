"""Content checksums, the keys for identifying files against the catalogue."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def content_crc32(content) -> Column:
    """CRC-32 (zip/PNG polynomial) as 8 lower-case hex digits."""
    return F.lpad(F.lower(F.hex(F.crc32(_col(content)))), 8, "0")


def content_md5(content) -> Column:
    """MD5 as 32 lower-case hex digits."""
    return F.md5(_col(content))


def content_sha1(content) -> Column:
    """SHA1 as 40 lower-case hex digits."""
    return F.sha1(_col(content))


def normalized_hash(h) -> Column:
    """A stored hash lower-cased with surrounding blanks removed; '' becomes null."""
    from romcat.functions.text import py_strip

    v = F.lower(py_strip(_col(h)))
    return F.when(v != "", v)
