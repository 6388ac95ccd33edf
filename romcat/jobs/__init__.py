"""Ready-to-run jobs over a folder of input tables.

Each job takes a SparkSession and the folder holding the input tables
(``dat_files``, ``rom_chunks``, ``local_files``, ``processed_files``,
``db_metadata`` as ``<name>.parquet``) and returns a DataFrame.  Jobs that
write (loads, exports, streams) do so under the session's shared checkpoint
folder and return what they wrote, read back.
"""
