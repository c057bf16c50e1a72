"""Ingest: map downloads onto each project's raw folder and merge them into its catalog.

Deliveries are (download, day) folders compared as text; a download ``2024.05`` is the fifth of
the year.  All decisions are made on file metadata; bytes are joined in only by the sinks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moorspark.functions.text import first_part, micros_between
from moorspark.sources.logs import frame_lines, is_sequence_log, with_stamp

CATALOG_COLUMNS = ["project", "rel_path", "length", "origin"]
FLAT_COLUMNS = ["project", "download", "day", "rel_path", "entry", "target_path", "kind", "length"]


def _delivery_name() -> F.Column:
    return F.concat(F.col("download"), F.lit("/"), F.col("day"))


def delivered_files(log_files: DataFrame, image_files: DataFrame, with_digest: bool = False) -> DataFrame:
    """Every delivered file once, with its byte length; ``day`` is null for download-root files.

    Image lengths come from the ``length`` column, so image bytes are read only for digests.
    """
    logs = log_files.select(
        "project", "download", "day", "rel_path", F.lit("log").alias("kind"),
        F.octet_length("content").cast("long").alias("length"),
        *([F.sha2(F.col("content").cast("binary"), 256).alias("digest")] if with_digest else []),
    )
    images = image_files.select(
        "project", "download", "day", "rel_path", F.lit("image").alias("kind"), "length",
        *([F.sha2("content", 256).alias("digest")] if with_digest else []),
    )
    keys = ["project", "download", "day", "rel_path", "kind"]
    return logs.unionByName(images).dropDuplicates(keys)


def flatten_downloads(log_files: DataFrame, image_files: DataFrame, with_digest: bool = False) -> DataFrame:
    """Map ``<day>/<entry>/<rest>`` to ``raw/<entry>/<rest>``; download-root files are left out."""
    files = delivered_files(log_files, image_files, with_digest).filter(F.col("day").isNotNull())
    files = files.withColumn("entry", first_part(F.col("rel_path"))).withColumn(
        "target_path", F.concat(F.lit("raw/"), F.col("rel_path"))
    )
    return files.select(*FLAT_COLUMNS, *(["digest"] if with_digest else []))


def existing_catalog(raw_catalog: DataFrame) -> DataFrame:
    """The raw folder as it was, in catalog form."""
    return raw_catalog.select("project", "rel_path", "length", F.lit("existing").alias("origin"))


def raw_entries(raw_catalog: DataFrame) -> DataFrame:
    """Entries already present in ``raw/``: the second part of ``raw/<entry>[/...]``."""
    present = raw_catalog.filter(F.col("rel_path").startswith("raw/"))
    entry = F.try_element_at(F.split(F.col("rel_path"), "/"), F.lit(2))
    return present.select("project", entry.alias("entry")).filter(F.col("entry") != "").distinct()


def skip_decisions(flat: DataFrame, raw_catalog: DataFrame | None) -> DataFrame:
    """Per delivered file, ``copied`` or ``skipped`` under skip-mode ingest.

    An entry is taken whole from its earliest delivery unless ``raw/`` already holds it; its later
    deliveries are skipped whole.  One entry can be a folder holding a large share of all files, so
    its first delivery comes from an aggregation, reduced map-side, joined back on (project, entry);
    adaptive execution can split a very large entry on that join, which it cannot do in a window.
    """
    firsts = flat.groupBy("project", "entry").agg(F.min(F.struct("download", "day")).alias("_first"))
    marked = flat.join(firsts, ["project", "entry"])
    is_first = (F.col("_first.download") == F.col("download")) & (F.col("_first.day") == F.col("day"))
    if raw_catalog is not None:
        present = raw_entries(raw_catalog).withColumn("_present", F.lit(True))
        marked = marked.join(present, ["project", "entry"], "left")
    else:
        marked = marked.withColumn("_present", F.lit(None).cast("boolean"))
    action = F.when(is_first & F.col("_present").isNull(), F.lit("copied")).otherwise(F.lit("skipped"))
    return marked.withColumn("action", action).drop("_first", "_present")


def catalog_after(decisions: DataFrame, raw_catalog: DataFrame | None) -> DataFrame:
    """Raw catalog after applying the copied files of ``decisions``."""
    added = decisions.filter(F.col("action") == "copied").select(
        "project", F.col("target_path").alias("rel_path"), "length", _delivery_name().alias("origin")
    )
    if raw_catalog is None:
        return added
    return existing_catalog(raw_catalog).unionByName(added)


def ingest_skip(flat: DataFrame, raw_catalog: DataFrame) -> DataFrame:
    """Catalog after merging all downloads, skipping entries already present."""
    return catalog_after(skip_decisions(flat, raw_catalog), raw_catalog)


def ingest_replace(flat: DataFrame) -> DataFrame:
    """Catalog rebuilt from the downloads alone, each entry from its earliest delivery."""
    return catalog_after(skip_decisions(flat, None), None)


def overwrite_decisions(flat: DataFrame) -> DataFrame:
    """Per delivered file, ``copied`` when it is the latest delivery of its target path."""
    latest = Window.partitionBy("project", "target_path")
    marked = flat.withColumn("_last", F.max(F.struct("download", "day")).over(latest))
    is_last = (F.col("_last.download") == F.col("download")) & (F.col("_last.day") == F.col("day"))
    return marked.withColumn("action", F.when(is_last, "copied").otherwise("replaced")).drop("_last")


def ingest_overwrite(flat: DataFrame, raw_catalog: DataFrame) -> DataFrame:
    """Catalog after merging all downloads, the latest delivered file replacing one at its path."""
    added = overwrite_decisions(flat).filter(F.col("action") == "copied").select(
        "project", F.col("target_path").alias("rel_path"), "length", _delivery_name().alias("origin")
    )
    kept = existing_catalog(raw_catalog).join(added.select("project", "rel_path"), ["project", "rel_path"], "left_anti")
    return kept.unionByName(added)


def ingest_report(decisions: DataFrame) -> DataFrame:
    """Per delivery day: files copied, and distinct entries skipped (a skipped folder counts once)."""
    skipped_entry = F.when(F.col("action") == "skipped", F.col("entry"))
    return decisions.groupBy("project", "download", "day").agg(
        F.count_if(F.col("action") == "copied").alias("copied"),
        F.countDistinct(skipped_entry).alias("skipped"),
    )


def delivery_steps(flat: DataFrame) -> DataFrame:
    """Distinct deliveries across all projects, numbered from 1 in (download, day) text order.

    The table has one row per delivery day, bounded by the calendar, so numbering it in a single
    partition is cheap.
    """
    deliveries = flat.select("download", "day").distinct()
    return deliveries.select(
        "download", "day", F.row_number().over(Window.orderBy("download", "day")).cast("long").alias("step"),
        _delivery_name().alias("delivery"),
    )


def ingest_replay_by_day(flat: DataFrame, raw_catalog: DataFrame) -> DataFrame:
    """Catalog after each delivery step of a skip-mode replay; step 0 is the raw catalog.

    A file copied at step r stays in every later catalog, so each row is repeated for the steps it
    is present in; the final step equals ``ingest_skip``.
    """
    steps = delivery_steps(flat)
    n_steps = steps.agg(F.max("step")).first()[0] or 0
    decisions = skip_decisions(flat, raw_catalog).filter(F.col("action") == "copied")
    added = decisions.join(steps.select("download", "day", F.col("step").alias("_from")), ["download", "day"]).select(
        "project", F.col("target_path").alias("rel_path"), "length", _delivery_name().alias("origin"), "_from"
    )
    existing = existing_catalog(raw_catalog).withColumn("_from", F.lit(0).cast("long"))
    present = existing.unionByName(added).withColumn(
        "step", F.explode(F.sequence(F.col("_from"), F.lit(n_steps).cast("long")))
    )
    named = present.join(steps.select("step", "delivery"), "step", "left")
    return named.select("step", "delivery", "project", "rel_path", "length", "origin")


def earliest_copies(flat: DataFrame) -> DataFrame:
    """One planned file per (project, target_path), from its earliest delivery."""
    first = Window.partitionBy("project", "target_path").orderBy("download", "day")
    return flat.withColumn("_rank", F.row_number().over(first)).filter(F.col("_rank") == 1).drop("_rank")


def changed_assets(flat: DataFrame, raw_catalog: DataFrame) -> DataFrame:
    """Planned files whose target is absent from the raw catalog or has another size."""
    planned = earliest_copies(flat)
    held = raw_catalog.select("project", F.col("rel_path").alias("target_path"), F.col("length").alias("existing_length"))
    joined = planned.join(held, ["project", "target_path"], "left")
    changed = F.col("existing_length").isNull() | (F.col("existing_length") != F.col("length"))
    return joined.filter(changed).select("project", "target_path", "download", "day", "length", "existing_length")


def route_sequences(flat: DataFrame, groups: DataFrame) -> DataFrame:
    """Where each file of a grouped sequence goes inside its group folder.

    A file belongs to a sequence when its entry equals the sequence's entry;
    ``<seq>/X_data.txt`` becomes ``raw_<label>/<seq_id>_UsedForMerge/X_UsedForMerge_data.txt``.
    Two logs of one stamp in an entry are one sequence, whose files are copied once.
    """
    files = earliest_copies(flat)
    seqs = groups.select(
        "project", first_part(F.col("rel_path")).alias("entry"), "seq_id", "config_label"
    ).distinct()
    joined = files.join(seqs, ["project", "entry"])
    rest = F.when(F.col("rel_path").contains("/"), F.expr("substring(rel_path, length(entry) + 2)")).otherwise(
        F.col("rel_path")
    )
    renamed = F.regexp_replace(rest, r"_data\.txt$", "_UsedForMerge_data.txt")
    target = F.concat(F.lit("raw_"), F.col("config_label"), F.lit("/"), F.col("seq_id"), F.lit("_UsedForMerge/"), renamed)
    return joined.select(
        "project", F.col("target_path").alias("source_path"), "seq_id", "config_label", target.alias("target"),
        "length", "download", "day", "rel_path", "kind",
    )


ROUTE_COLUMNS = ["project", "source_path", "seq_id", "config_label", "target", "length"]


def duplicate_deliveries(flat_with_digest: DataFrame) -> DataFrame:
    """Target paths delivered in more than one (download, day), and whether the copies differ."""
    agg = flat_with_digest.groupBy("project", "target_path").agg(
        F.countDistinct("download", "day").alias("n_copies"),
        F.min(_delivery_name()).alias("first_delivery"),
        F.max(_delivery_name()).alias("last_delivery"),
        F.countDistinct("length").alias("n_lengths"),
        (F.countDistinct("digest") > 1).alias("differs"),
    )
    return agg.filter(F.col("n_copies") > 1)


def storage_by_download(log_files: DataFrame, image_files: DataFrame) -> DataFrame:
    """Files, bytes and days per project, download and kind, repeated rows counted once."""
    files = delivered_files(log_files, image_files)
    return files.groupBy("project", "download", "kind").agg(
        F.count("*").alias("n_files"), F.sum("length").alias("bytes"), F.countDistinct("day").alias("n_days")
    )


def delivery_lag(log_files: DataFrame) -> DataFrame:
    """How late each stamped sequence log first arrived relative to its recording start."""
    logs = log_files.select("project", "download", "day", "rel_path", "modified_at").filter(
        is_sequence_log(F.col("rel_path"), F.col("day"))
    )
    logs = with_stamp(logs).filter(F.col("seq_start").isNotNull())
    agg = logs.groupBy("project", "rel_path", "seq_start").agg(
        F.min(F.struct("download", "day")).alias("_first"),
        F.countDistinct("download", "day").alias("n_deliveries"),
        F.min("modified_at").alias("_arrived"),
        (F.countDistinct("download") > 1).alias("late"),
    )
    return agg.select(
        "project", "rel_path", F.col("_first.download").alias("first_download"), F.col("_first.day").alias("first_day"),
        "n_deliveries", (micros_between(F.col("seq_start"), F.col("_arrived")) / 3_600_000_000.0).alias("lag_hours"),
        "late",
    )



def grown_redeliveries(log_files: DataFrame) -> DataFrame:
    """Stamped logs whose latest delivery has more frame rows than the earliest one.

    One shuffle on (project, rel_path) finds each log's earliest and latest delivery; only those
    two copies are parsed.  ``extra_first_ts`` is the least time among the latest copy's frames
    past the earliest copy's last frame line.
    """
    logs = with_stamp(log_files.filter(is_sequence_log(F.col("rel_path"), F.col("day")))).filter(
        F.col("seq_start").isNotNull()
    )
    key = Window.partitionBy("project", "rel_path")
    asc = key.orderBy("download", "day")
    desc = key.orderBy(F.col("download").desc(), F.col("day").desc())
    marked = (
        logs.withColumn("_asc", F.row_number().over(asc))
        .withColumn("_rank", F.dense_rank().over(asc))
        .withColumn("_desc", F.row_number().over(desc))
        .withColumn("_n", F.max("_rank").over(key))
    )
    ends = marked.filter((F.col("_n") > 1) & ((F.col("_asc") == 1) | (F.col("_desc") == 1))).withColumn(
        "copy", F.when(F.col("_asc") == 1, F.lit("first")).otherwise(F.lit("last"))
    )
    frames = frame_lines(ends, carry=["copy"]).filter(F.col("ok"))
    is_first = F.col("copy") == "first"
    stats = frames.groupBy("project", "rel_path").agg(
        F.count_if(is_first).alias("first_frames"),
        F.count_if(~is_first).alias("last_frames"),
        F.max(F.when(is_first, F.col("line_no"))).alias("_first_end"),
    )
    grown = stats.filter(F.col("last_frames") > F.col("first_frames"))
    later = frames.filter(~is_first).join(grown.select("project", "rel_path", "_first_end"), ["project", "rel_path"])
    extra = later.filter(F.col("line_no") > F.coalesce(F.col("_first_end"), F.lit(-1))).groupBy(
        "project", "rel_path"
    ).agg(F.min("ts").alias("extra_first_ts"))
    return grown.join(extra, ["project", "rel_path"], "left").select(
        "project", "rel_path", "first_frames", "last_frames", "extra_first_ts"
    )


def late_redeliveries(log_files: DataFrame) -> DataFrame:
    """Sequence logs delivered again with different content after their first delivery.

    ``changed_delivery`` is the earliest later delivery whose bytes differ from the first;
    ``grew`` is true when that content starts with the first content.  The window is per log.
    """
    logs = log_files.filter(is_sequence_log(F.col("rel_path"), F.col("day"))).dropDuplicates(
        ["project", "download", "day", "rel_path"]
    )
    logs = logs.select(
        "project", "rel_path", _delivery_name().alias("delivery"), "download", "day", "content",
        F.sha2(F.col("content").cast("binary"), 256).alias("_digest"),
    )
    in_order = Window.partitionBy("project", "rel_path").orderBy("download", "day")
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    marked = logs.withColumn("_first", F.first(F.struct("delivery", "_digest", "content")).over(whole))
    changed = marked.filter(F.col("_digest") != F.col("_first._digest"))
    earliest = changed.groupBy("project", "rel_path").agg(
        F.min_by(
            F.struct("delivery", F.col("content").startswith(F.col("_first.content")).alias("grew")),
            F.struct("download", "day"),
        ).alias("_c"),
        F.first("_first.delivery").alias("first_delivery"),
    )
    return earliest.select(
        "project", "rel_path", "first_delivery", F.col("_c.delivery").alias("changed_delivery"),
        F.col("_c.grew").alias("grew"),
    )
