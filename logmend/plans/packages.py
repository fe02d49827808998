"""Package mirror checks: manifest against listing, and snapshot history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logmend.operators import reconcile
from logmend.sources.tables import read_table


def manifest_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each expected package name labelled ok, missing or ambiguous."""
    manifest = read_table(spark, data_dir, "pkg_manifest")
    listing = read_table(spark, data_dir, "pkg_listing")
    return reconcile.reconcile_manifest(manifest, listing)


def snapshot_new_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per mirror, files first seen in the newest snapshot."""
    return reconcile.newest_only(read_table(spark, data_dir, "pkg_snapshots"))


def snapshot_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per mirror, every file once, with the earliest snapshot holding it."""
    return reconcile.first_appearance(read_table(spark, data_dir, "pkg_snapshots"))


# DuckDB SQL stating each job's result over the input tables.
MANIFEST_RECONCILE_SQL = """WITH m AS (
  SELECT mirror, line_no, name, lower(name) AS ln, lower(split_part(name, '-', 1)) AS a,
         lower(CASE WHEN contains(name, '-') THEN split_part(name, '-', 2) ELSE name END) AS b
  FROM pkg_manifest),
c AS (
  SELECT m.mirror, m.line_no, m.name,
         count(l.file_name) FILTER (WHERE starts_with(lower(l.file_name), m.ln)) AS n1,
         count(l.file_name) FILTER (WHERE starts_with(lower(l.file_name), m.a)
                                     AND contains(lower(l.file_name), m.b)) AS n2
  FROM m LEFT JOIN pkg_listing l ON l.mirror = m.mirror
  GROUP BY m.mirror, m.line_no, m.name)
SELECT mirror, line_no, name, CASE WHEN n1 > 0 THEN n1 ELSE n2 END AS matches,
       CASE CASE WHEN n1 > 0 THEN n1 ELSE n2 END WHEN 1 THEN 'ok' WHEN 0 THEN 'missing'
            ELSE 'ambiguous' END AS status
FROM c"""
SNAPSHOT_NEW_KEYS_SQL = """WITH f AS (SELECT mirror, file_name, min(snap_no) AS first_snap
                    FROM pkg_snapshots GROUP BY mirror, file_name),
n AS (SELECT mirror, max(snap_no) AS newest FROM pkg_snapshots GROUP BY mirror)
SELECT f.mirror, f.file_name FROM f JOIN n ON f.mirror = n.mirror WHERE f.first_snap = n.newest"""
SNAPSHOT_MERGE_SQL = """SELECT mirror, file_name, min(snap_no) AS snap_no,
       arg_min(snap_dir, snap_no) AS snap_dir FROM pkg_snapshots GROUP BY mirror, file_name"""
