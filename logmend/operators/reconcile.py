"""Reconciling expected package names and folder snapshots.

Prefix and substring matches are turned into equi-joins on ``(mirror, text)``: a
file name is cut to each distinct length the other side needs, or found by its
short runs of characters, so no name is compared with every file of its mirror.
The tables of distinct lengths are left to adaptive execution, which
broadcasts them when their measured size allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmend.session import written

# Characters in a run of the index that finds names within file names.
RUN = 3


def _lower(c: Column) -> Column:
    """Simple lower-casing, applied to both sides of a match: one character for
    one, unlike full lower-casing of a dotted capital I or a final sigma."""
    return F.lower(F.translate(c, "\u0130\u03a3", "i\u03c3"))


def prefix_matches(needles: DataFrame, files: DataFrame) -> DataFrame:
    """``(_id, file_name)`` for every file whose lower-cased name starts with the
    needle (``mirror, _id, _needle``, already lower-cased).

    Each file is cut to every distinct needle length of its mirror, so the
    match is an equi-join on ``(mirror, cut)``; an empty needle matches every
    file.
    """
    lengths = needles.select("mirror", F.char_length("_needle").alias("_len")).distinct()
    cut = (files.join(lengths, "mirror")
           .where(F.char_length("_lf") >= F.col("_len"))
           .select("mirror", "file_name", F.substring("_lf", 1, F.col("_len")).alias("_needle")))
    return needles.join(cut, ["mirror", "_needle"]).select("_id", "file_name")


def runs(text: str, length: Column) -> Column:
    """The different runs of ``length`` characters in column ``text``."""
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.char_length(text) - length + 1),
                                        lambda at: F.substring(F.col(text), at, length)))


def containment_matches(needles: DataFrame, files: DataFrame) -> DataFrame:
    """``(_id, file_name)`` for every file whose lower-cased name starts with
    ``_pre`` and contains ``_part`` (not empty).

    Files are found through an index of their short runs of characters: a
    needle is looked up by the rarest run of its ``_part`` only, and what is found
    is compared in full.  The index has at most ``RUN`` rows per character of a
    file name, whatever the needles' lengths.
    """
    sized = needles.withColumn("_n", F.least(F.char_length("_part"), F.lit(RUN)))
    sizes = sized.select("mirror", "_n").distinct()
    index = files.join(sizes, "mirror").where(F.char_length("_lf") >= F.col("_n")).select(
        "mirror", "file_name", "_lf", F.explode(runs("_lf", F.col("_n"))).alias("_run"))
    held = index.groupBy("mirror", "_run").agg(F.count(F.lit(1)).alias("_files"))
    looked_up = sized.withColumn("_run", F.explode(runs("_part", F.col("_n")))).join(held, ["mirror", "_run"], "left")
    rarest = looked_up.groupBy("mirror", "_id", "_pre", "_part").agg(
        F.min_by("_run", F.coalesce("_files", F.lit(0))).alias("_run"))
    return (rarest.join(index, ["mirror", "_run"])
            .where(F.col("_lf").startswith(F.col("_pre")) & F.col("_lf").contains(F.col("_part")))
            .select("_id", "file_name"))


def reconcile_manifest(manifest: DataFrame, listing: DataFrame) -> DataFrame:
    """Label each manifest row ok, missing or ambiguous by its matches in the
    same mirror's listing.

    ``matches`` is the number of files starting with the name (ignoring
    case); when none does, the number starting with the name's first
    ``-``-separated token and containing its second.  Only names with a ``-``
    and no file of their own are looked up a second time, since for others both
    counts are the same.
    """
    names = manifest.select("mirror", "line_no", "name",
                            F.struct("mirror", "line_no").alias("_id"))
    files = listing.select("mirror", "file_name", _lower(F.col("file_name")).alias("_lf"))
    count = F.count_distinct("file_name")
    whole = names.select("mirror", "_id", _lower(F.col("name")).alias("_needle"))
    first = names.join(prefix_matches(whole, files).groupBy("_id").agg(count.alias("_n1")), "_id", "left")
    first = written(first, "names-matched")
    rest = first.where(F.col("_n1").isNull() & F.col("name").contains("-")).select(
        "mirror", "_id", _lower(F.substring_index("name", "-", 1)).alias("_pre"),
        _lower(F.split("name", "-", -1).getItem(1)).alias("_part"))
    # An empty second token is contained in every file: a prefix match on the first.
    second = prefix_matches(rest.where("_part = ''").select("mirror", "_id", F.col("_pre").alias("_needle")), files) \
        .unionByName(containment_matches(rest.where("_part <> ''"), files)).groupBy("_id").agg(count.alias("_n2"))
    combined = first.join(second, "_id", "left").withColumn("matches", F.coalesce("_n1", "_n2", F.lit(0)).cast("bigint"))
    status = (F.when(F.col("matches") == 1, F.lit("ok"))
              .when(F.col("matches") == 0, F.lit("missing")).otherwise(F.lit("ambiguous")))
    return combined.select("mirror", "line_no", "name", "matches", status.alias("status"))


def first_appearance(snapshots: DataFrame) -> DataFrame:
    """Per mirror and file, the earliest snapshot holding it."""
    first = F.min(F.struct("snap_no", "snap_dir"))
    return (snapshots.groupBy("mirror", "file_name").agg(first.alias("_f"))
            .select("mirror", "file_name", "_f.snap_no", "_f.snap_dir"))


def newest_only(snapshots: DataFrame) -> DataFrame:
    """Per mirror, files of the newest snapshot that no earlier one holds."""
    newest = snapshots.groupBy("mirror").agg(F.max("snap_no").alias("_newest"))
    firsts = snapshots.groupBy("mirror", "file_name").agg(F.min("snap_no").alias("_first"))
    return (firsts.join(newest, "mirror")
            .where(F.col("_first") == F.col("_newest"))
            .select("mirror", "file_name"))
