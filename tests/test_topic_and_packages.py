import os

import pytest

from logmend.plans import packages, parsing, topic
from tests import model
from tests.helpers import assert_same, rows_from, rows_of, table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def _wire(data_dir):
    t = table(data_dir, "wire_records")
    return [dict(topic=tp, partition=int(p), offset=int(o), key=None if k is None else bytes(k),
                 value=None if v is None else bytes(v))
            for tp, p, o, k, v in zip(t.topic, t.partition, t.offset, t.key, t.value)]


def test_decode_and_audit(spark, data_dir):
    recs = [r for r in _wire(data_dir) if r["topic"] == "AppEvent"]
    dec, audit = [], []
    for r in recs:
        if r["key"] is None or r["value"] is None:
            continue
        key = r["key"].decode("utf-8", "replace")
        line = model.strip_cr(r["value"].decode("utf-8", "replace"))
        dec.append(dict(partition=r["partition"], offset=r["offset"], key=key, line=line))
        try:
            r["value"].decode("utf-8")
            valid = True
        except UnicodeDecodeError:
            valid = False
        implied = model.derive_key(model.split_fields(line))
        if implied != key or not valid:
            audit.append(dict(partition=r["partition"], offset=r["offset"], wire_key=key,
                              implied_key=implied, valid_utf8=valid))
    assert_same(rows_of(topic.decode_records(spark, data_dir)),
                rows_from(dec, ["partition", "offset", "key", "line"]))
    assert_same(rows_of(topic.wire_key_audit(spark, data_dir)),
                rows_from(audit, ["partition", "offset", "wire_key", "implied_key", "valid_utf8"]))


def test_topic_source_and_duplicates(spark, data_dir):
    recs = _wire(data_dir)
    cols = ["partition", "offset", "key", "value"]
    assert_same(rows_of(topic.topic_source(spark, data_dir), cols),
                rows_from([r for r in recs if r["topic"] == "AppEvent"], cols))
    first = {}
    for r in sorted(recs, key=lambda r: r["offset"]):
        if r["key"] is None or r["value"] is None:
            continue
        first.setdefault((r["topic"], r["partition"], r["key"], r["value"]), r["offset"])
    dups = [dict(topic=r["topic"], partition=r["partition"], offset=r["offset"],
                 first_offset=first[(r["topic"], r["partition"], r["key"], r["value"])])
            for r in recs if r["key"] is not None and r["value"] is not None
            and first[(r["topic"], r["partition"], r["key"], r["value"])] < r["offset"]]
    assert_same(rows_of(topic.topic_duplicates(spark, data_dir)),
                rows_from(dups, ["topic", "partition", "offset", "first_offset"]))


def test_topic_sink_partitions_and_offsets(spark, data_dir):
    out = topic.topic_sink(spark, data_dir).collect()
    enc = rows_of(parsing.encode_records(spark, data_dir), ["seq", "topic", "key", "value"])
    assert rows_from(out, ["seq", "topic", "key", "value"]) == enc
    part_of = {}
    for r in out:
        assert part_of.setdefault(bytes(r.key), r.partition) == r.partition
    by_part = {}
    for r in sorted(out, key=lambda r: r.seq):
        by_part.setdefault(r.partition, []).append(r.offset)
    for offs in by_part.values():
        assert offs == list(range(len(offs)))


def _reconcile_model(manifest, listing):
    files = {}
    for m, f in zip(listing.mirror, listing.file_name):
        files.setdefault(m, []).append(f.lower())
    out = []
    for m, ln, name in zip(manifest.mirror, manifest.line_no, manifest.name):
        fs = files.get(m, [])
        low = name.lower()
        n1 = sum(f.startswith(low) for f in fs)
        if n1:
            n = n1
        else:
            a = name.split("-")[0].lower()
            b = (name.split("-")[1] if "-" in name else name).lower()
            n = sum(f.startswith(a) and b in f for f in fs)
        status = "ok" if n == 1 else "missing" if n == 0 else "ambiguous"
        out.append(dict(mirror=m, line_no=int(ln), name=name, matches=n, status=status))
    return out


def test_manifest_reconcile(spark, data_dir):
    want = _reconcile_model(table(data_dir, "pkg_manifest"), table(data_dir, "pkg_listing"))
    assert_same(rows_of(packages.manifest_reconcile(spark, data_dir)),
                rows_from(want, ["mirror", "line_no", "name", "matches", "status"]))


def test_snapshots(spark, data_dir):
    t = table(data_dir, "pkg_snapshots")
    first, newest = {}, {}
    for m, n, d, f in sorted(zip(t.mirror, t.snap_no, t.snap_dir, t.file_name), key=lambda x: x[1]):
        first.setdefault((m, f), (int(n), d))
        newest[m] = max(newest.get(m, 0), int(n))
    merge = [dict(mirror=m, file_name=f, snap_no=n, snap_dir=d) for (m, f), (n, d) in first.items()]
    new = [dict(mirror=m, file_name=f) for (m, f), (n, d) in first.items() if n == newest[m]]
    assert_same(rows_of(packages.snapshot_merge(spark, data_dir)),
                rows_from(merge, ["mirror", "file_name", "snap_no", "snap_dir"]))
    assert_same(rows_of(packages.snapshot_new_keys(spark, data_dir)), rows_from(new, ["mirror", "file_name"]))
