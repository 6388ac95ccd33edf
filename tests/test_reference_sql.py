"""Every job that has reference SQL returns exactly what the SQL returns."""

import pytest

from romcat.jobs import catalog, documents, identify, loads
from tests.conftest import dataset_dirs
from tests.oracle import assert_same, duck

CASES = {
    "platform_summary": (catalog.platform_summary, catalog.PLATFORM_SUMMARY_SQL),
    "year_histogram": (catalog.year_histogram, catalog.YEAR_HISTOGRAM_SQL),
    "hash_conflicts": (catalog.hash_conflicts, catalog.HASH_CONFLICTS_SQL),
    "collection_completeness": (catalog.collection_completeness, catalog.COLLECTION_COMPLETENESS_SQL),
    "missing_roms": (catalog.missing_roms, catalog.MISSING_ROMS_SQL),
    "human_size": (catalog.human_size, catalog.HUMAN_SIZE_SQL),
    "is_verified": (catalog.is_verified, catalog.IS_VERIFIED_SQL),
    "filter_ilike": (catalog.filter_ilike, catalog.FILTER_ILIKE_SQL),
    "count_filtered": (catalog.count_filtered, catalog.COUNT_FILTERED_SQL),
    "count_all": (catalog.count_all, catalog.COUNT_ALL_SQL),
    "verified_by_platform": (catalog.verified_by_platform, catalog.VERIFIED_BY_PLATFORM_SQL),
    "page_sorted": (catalog.page_sorted, catalog.PAGE_SORTED_SQL),
    "page_filtered": (catalog.page_filtered, catalog.PAGE_FILTERED_SQL),
    "page_halfway": (catalog.page_halfway, catalog.PAGE_HALFWAY_SQL),
    "page_keyset": (catalog.page_keyset, catalog.PAGE_KEYSET_SQL),
    "dup_crc": (catalog.dup_crc, catalog.DUP_CRC_SQL),
    "dup_md5": (catalog.dup_md5, catalog.DUP_MD5_SQL),
    "dup_sha1": (catalog.dup_sha1, catalog.DUP_SHA1_SQL),
    "discover_dat_files": (documents.discover_dat_files, documents.DISCOVER_DAT_FILES_SQL),
    "path_metadata": (documents.path_metadata, documents.PATH_METADATA_SQL),
    "release_tag": (documents.release_tag, documents.RELEASE_TAG_SQL),
    "release_mix": (documents.release_mix, documents.RELEASE_MIX_SQL),
    "duplicate_dat_content": (documents.duplicate_dat_content, documents.DUPLICATE_DAT_CONTENT_SQL),
    "basename_collisions": (documents.basename_collisions, documents.BASENAME_COLLISIONS_SQL),
    "clean_filename": (identify.clean_filename, identify.CLEAN_FILENAME_SQL),
    "jaro_winkler": (identify.jaro_winkler, identify.JARO_WINKLER_SQL),
    "hash_lookup": (identify.hash_lookup, identify.HASH_LOOKUP_SQL),
    "hash_lookup_sha1": (identify.hash_lookup_sha1, identify.HASH_LOOKUP_SHA1_SQL),
    "hash_lookup_platform": (identify.hash_lookup_platform, identify.HASH_LOOKUP_PLATFORM_SQL),
    "hash_lookup_normalized": (identify.hash_lookup_normalized, identify.HASH_LOOKUP_NORMALIZED_SQL),
    "fuzzy_lookup": (identify.fuzzy_lookup, identify.FUZZY_LOOKUP_SQL),
    "fuzzy_lookup_platform": (identify.fuzzy_lookup_platform, identify.FUZZY_LOOKUP_PLATFORM_SQL),
    "resolve_hybrid": (identify.resolve_hybrid, identify.RESOLVE_HYBRID_SQL),
    "unmatched_local_files": (identify.unmatched_local_files, identify.UNMATCHED_LOCAL_FILES_SQL),
    "resume_pending": (loads.resume_pending, loads.RESUME_PENDING_SQL),
    "local_duplicates": (identify.local_duplicates, identify.LOCAL_DUPLICATES_SQL),
    "snapshot_lookup": (identify.snapshot_lookup, identify.SNAPSHOT_LOOKUP_SQL),
    "rename_plan": (identify.rename_plan, identify.RENAME_PLAN_SQL),
    "platform_coverage": (identify.platform_coverage, identify.PLATFORM_COVERAGE_SQL),
    "metadata_get": (loads.metadata_get, loads.METADATA_GET_SQL),
    "metadata_upsert": (loads.metadata_upsert, loads.METADATA_UPSERT_SQL),
    "version_gate": (loads.version_gate, loads.VERSION_GATE_SQL),
    "parquet_export": (loads.parquet_export, loads.PARQUET_EXPORT_SQL),
    "parquet_import": (loads.parquet_import, loads.PARQUET_IMPORT_SQL),
    "wipe_catalog": (loads.wipe_catalog, loads.WIPE_CATALOG_SQL),
}


@pytest.mark.parametrize("tables_dir", dataset_dirs(), ids=lambda p: p.rsplit("/", 1)[-1])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, tables_dir, name):
    job, sql = CASES[name]
    assert_same(job(spark, tables_dir), duck(tables_dir), sql, name)
