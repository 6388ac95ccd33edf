"""romcat: a file-catalogue engine on Spark.

Catalogue documents ("DAT" files) list games, each with ROM files and their size
and checksums.  romcat reads folders of such documents (XML or parenthesised
text), flattens them into one typed catalogue table, keeps resumable,
file-atomic loads with a ledger, and answers questions on the catalogue:
filtered counts and pages, duplicate finding, Parquet import/export and bulk
identification of local files by checksum with a Jaro-Winkler name fallback.

All work runs as Spark DataFrame plans; Python runs on executors only to parse
XML and to score names, in Arrow batches.
"""

from romcat.schema import CATALOG_COLUMNS, CATALOG_SCHEMA

__all__ = ["CATALOG_COLUMNS", "CATALOG_SCHEMA"]
