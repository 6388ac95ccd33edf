"""Column functions of the catalogue (JVM-side expressions unless stated)."""

from romcat.functions.hashes import content_crc32, content_md5, content_sha1
from romcat.functions.size import human_size, parse_size
from romcat.functions.text import (
    basename,
    clean_filename,
    parent_folder,
    path_metadata_columns,
    py_strip,
    release_tag,
    release_year,
    title_of,
)

__all__ = [
    "basename",
    "clean_filename",
    "content_crc32",
    "content_md5",
    "content_sha1",
    "human_size",
    "parent_folder",
    "parse_size",
    "path_metadata_columns",
    "py_strip",
    "release_tag",
    "release_year",
    "title_of",
]
