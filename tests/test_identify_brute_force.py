"""Jobs without reference SQL, checked against plain-Python computations."""

import hashlib
import os
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from romcat.jobs import catalog, documents, identify, loads
from tests.conftest import dataset_dirs

CAT_COLS = ["dat_filename", "platform", "category", "game_name", "title", "release_year", "description",
            "rom_name", "size", "crc", "md5", "sha1", "status", "system"]


def _local(tables_dir):
    rows = pq.read_table(f"{tables_dir}/local_files.parquet", columns=["path", "length", "content"]).to_pylist()
    return [(r["path"], r["length"], bytes(r["content"])) for r in rows]


def _catalogue(tables_dir):
    rows = pq.read_table(f"{tables_dir}/rom_chunks.parquet").to_pylist()
    return [tuple(r["filename"] if c == "dat_filename" else r[c] for c in CAT_COLS) for r in rows]


def _order_key(row):
    return tuple((v is None, v.encode("utf-8") if isinstance(v, str) else v) for v in
                 (row[0], row[3], row[7], row[1], row[2], row[4], row[5], row[6], row[8], row[9], row[10],
                  row[11], row[12], row[13]))


@pytest.mark.parametrize("tables_dir", dataset_dirs(), ids=lambda p: p.rsplit("/", 1)[-1])
def test_file_hashes(spark, tables_dir):
    expected = {p: (n, f"{zlib.crc32(c):08x}", hashlib.md5(c).hexdigest(), hashlib.sha1(c).hexdigest())
                for p, n, c in _local(tables_dir)}
    got = {r.path: (r.length, r.crc, r.md5, r.sha1) for r in identify.file_hashes(spark, tables_dir).collect()}
    assert got == expected


@pytest.mark.parametrize("tables_dir", dataset_dirs(), ids=lambda p: p.rsplit("/", 1)[-1])
def test_hash_lookup_crc(spark, tables_dir):
    by_crc = defaultdict(list)
    for row in _catalogue(tables_dir):
        if row[9]:
            by_crc[row[9]].append(row)
    expected = {}
    for p, _, c in _local(tables_dir):
        cands = by_crc.get(f"{zlib.crc32(c):08x}")
        if cands:
            b = min(cands, key=_order_key)
            expected[p] = (b[7], b[4], b[1], b[2], b[5], b[6], b[8], b[10], b[12], b[13], b[9], 1.0)
    got = {r.path: tuple(r)[1:] for r in identify.hash_lookup_crc(spark, tables_dir).collect()}
    assert got == expected


@pytest.mark.parametrize("tables_dir", dataset_dirs(), ids=lambda p: p.rsplit("/", 1)[-1])
def test_match_quality(spark, tables_dir):
    by_md5 = defaultdict(set)
    for row in _catalogue(tables_dir):
        if row[10]:
            by_md5[row[10]].add((row[8], row[9]))
    expected = Counter()
    for p, n, c in _local(tables_dir):
        fcrc = f"{zlib.crc32(c):08x}"
        for size, crc in by_md5.get(hashlib.md5(c).hexdigest(), ()):
            q = (20 if size == n else 0) + (80 if crc and crc.lower() == fcrc else 0)
            expected[(p, size, crc, q)] += 1
    got = Counter(tuple(r) for r in identify.match_quality(spark, tables_dir).collect())
    assert got == expected


@pytest.mark.parametrize("tables_dir", dataset_dirs(), ids=lambda p: p.rsplit("/", 1)[-1])
def test_bulk_identify_follows_resolve(spark, tables_dir):
    resolved = {r.path: r for r in identify.resolve_hybrid(spark, tables_dir).collect()}
    crcs_of = defaultdict(set)
    for r in _catalogue(tables_dir):
        crcs_of[(r[0], r[3], r[7], r[10], r[8])].add(r[9])
    local = {p: (n, f"{zlib.crc32(c):08x}") for p, n, c in _local(tables_dir)}

    def human(v):
        power = min((max(v, 1).bit_length() - 1) // 10, 4)
        return f"{v / 1024**power:.2f} {('B', 'KB', 'MB', 'GB', 'TB')[power]}"

    got = {r.path: r for r in identify.bulk_identify_files(spark, tables_dir).collect()}
    assert set(got) == set(resolved)
    for path, r in got.items():
        h = resolved[path]
        assert (r.match_type, r.dat_filename, r.game_name, r.rom_name, r.platform) == (
            h.match_type, h.dat_filename, h.game_name, h.rom_name, h.platform)
        if h.match_type == "none":
            assert r.quality is None and r.size_text is None and r.score is None
            continue
        assert round(r.score, 9) == round(h.score, 9)
        crcs = crcs_of[(h.dat_filename, h.game_name, h.rom_name, h.md5, h.size)]
        n, fcrc = local[path]
        options = {(20 if h.size == n else 0) + (80 if c and c.lower() == fcrc else 0) for c in crcs}
        assert r.quality in options
        assert r.size_text == human(h.size)


@pytest.mark.parametrize("tables_dir", dataset_dirs(), ids=lambda p: p.rsplit("/", 1)[-1])
def test_ledger_insert_ignore(spark, tables_dir):
    ledger = {r["filename"]: r["processed_at"] for r in
              pq.read_table(f"{tables_dir}/processed_files.parquet").to_pylist()}
    loaded = {r.dat_filename for r in documents.polyglot_scan(spark, tables_dir).select("dat_filename").collect()}
    got = {r.filename: (r.is_new, r.processed_at) for r in loads.ledger_insert_ignore(spark, tables_dir).collect()}
    assert set(got) == set(ledger) | loaded
    for name, (is_new, at) in got.items():
        assert is_new == (name not in ledger)
        if not is_new:
            assert at == ledger[name].replace(tzinfo=None)


@pytest.mark.parametrize("tables_dir", dataset_dirs(), ids=lambda p: p.rsplit("/", 1)[-1])
def test_release_diff_and_load_stats(spark, tables_dir):
    def pairs(rows):
        out = defaultdict(set)
        for platform, md5 in rows:
            m = (md5 or "").strip().lower()
            if m:
                out[platform].add(m)
        return out

    old = pairs((r[1], r[10]) for r in _catalogue(tables_dir))
    scanned = documents.polyglot_scan(spark, tables_dir).collect()
    new = pairs((r.platform, r.md5) for r in scanned)
    expected = {p: (len(new[p] - old[p]), len(old[p] - new[p]), len(new[p] & old[p])) for p in set(old) | set(new)}
    got = {r.platform: (r.added, r.removed, r.kept) for r in loads.release_diff(spark, tables_dir).collect()}
    assert got == expected
    stats = loads.load_stats(spark, tables_dir).first()
    rejected = documents.reject_malformed(spark, tables_dir).count()
    cands = documents.discover_dat_files(spark, tables_dir).collect()
    assert tuple(stats) == (len(scanned), len(cands) - rejected, rejected, sum(r.length for r in cands))


@pytest.mark.parametrize("tables_dir", dataset_dirs(), ids=lambda p: p.rsplit("/", 1)[-1])
def test_release_game_diff(spark, tables_dir):
    def roms(rows):
        out = defaultdict(set)
        for platform, game, rom, md5 in rows:
            out[(platform, game, rom)].add((md5 or "").strip().lower() or None)
        return out

    old = roms((r[1], r[3], r[7], r[10]) for r in _catalogue(tables_dir))
    scanned = documents.polyglot_scan(spark, tables_dir).collect()
    new = roms((r.platform, r.game_name, r.rom_name, r.md5) for r in scanned)
    expected = defaultdict(lambda: [0, 0, 0, 0])
    for key in set(old) | set(new):
        counts = expected[key[:2]]
        if key not in old:
            counts[0] += 1
        elif key not in new:
            counts[1] += 1
        elif old[key] != new[key]:
            counts[2] += 1
        else:
            counts[3] += 1
    got = {(r.platform, r.game_name): [r.added, r.removed, r.changed, r.kept]
           for r in loads.release_game_diff(spark, tables_dir).collect()}
    assert got == dict(expected)


def test_platform_restricted_fuzzy_never_beats_global(spark, data_dir):
    tables_dir = os.path.join(data_dir, "sf0.001")
    overall = {r.path: r.score for r in identify.fuzzy_lookup(spark, tables_dir).collect()}
    for r in identify.fuzzy_lookup_platform(spark, tables_dir).collect():
        assert r.platform == "Vexa Nova 64" and r.score <= overall[r.path] + 1e-12


def test_hash_lookup_variants_are_consistent(spark, data_dir):
    tables_dir = os.path.join(data_dir, "sf0.001")
    exact = {r.path for r in identify.hash_lookup(spark, tables_dir).collect()}
    normalized = {r.path for r in identify.hash_lookup_normalized(spark, tables_dir).collect()}
    assert exact <= normalized
    assert catalog.count_all(spark, tables_dir).first().n == len(_catalogue(tables_dir))


def test_suspect_dumps_are_the_fuzzy_identifications(spark, data_dir):
    tables_dir = os.path.join(data_dir, "sf0.001")
    bulk = {r.path: r for r in identify.bulk_identify_files(spark, tables_dir).collect() if r.match_type == "fuzzy"}
    got = {r.path: r for r in identify.suspect_dumps(spark, tables_dir).collect()}
    assert set(got) == set(bulk)
    assert all((got[p].game_name, got[p].quality) == (bulk[p].game_name, bulk[p].quality) for p in got)
