"""Image files: archive members and the vignette catalog."""

from __future__ import annotations

import io
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moorspark.functions.text import file_name, second_key

MEMBER_SCHEMA = (
    "project string, download string, day string, rel_path string, length bigint, content binary, "
    "archive_path string, readable boolean"
)
# Members are handed back to Spark in batches of at most this many bytes.
_BATCH_BYTES = 64 * 1024 * 1024


def _safe_member(name: str) -> bool:
    """Members with absolute paths or ``..`` parts would land outside the archive's folder."""
    if name.startswith(("/", "\\")) or (len(name) > 1 and name[1] == ":"):
        return False
    return ".." not in name.replace("\\", "/").split("/")


def _read_archive(data: bytes) -> dict[str, zipfile.ZipInfo] | None:
    """Members of one archive by name; None when the archive cannot be read whole.

    Every member is unpacked once, piece by piece, so that a damaged archive is known before any of its
    members is handed on and no archive is held unpacked.
    """
    try:
        with zipfile.ZipFile(io.BytesIO(data)) as archive:
            infos = [i for i in archive.infolist() if not i.is_dir() and _safe_member(i.filename)]
            for info in infos:
                with archive.open(info) as member:
                    while member.read(1 << 20):
                        pass
            return {i.filename: i for i in infos}
    except (zipfile.BadZipFile, zipfile.LargeZipFile, OSError, EOFError, ValueError, NotImplementedError,
            RuntimeError, zlib.error):
        return None


def _expand(keep_bytes: bool):
    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, size = [], 0
        for batch in batches:
            for rec in batch.itertuples(index=False):
                folder = rec.rel_path.rsplit("/", 1)[0] + "/" if "/" in rec.rel_path else ""
                members = _read_archive(rec.content)
                if members is None:
                    rows.append((rec.project, rec.download, rec.day, rec.rel_path, None, None, rec.rel_path, False))
                    continue
                with zipfile.ZipFile(io.BytesIO(rec.content)) as archive:
                    for name, info in members.items():
                        body = archive.read(info) if keep_bytes else None
                        at = (rec.project, rec.download, rec.day, folder + name)
                        rows.append((*at, info.file_size, body, rec.rel_path, True))
                        size += len(body or b"")
                        if size >= _BATCH_BYTES:
                            yield pd.DataFrame(rows, columns=_COLUMNS)
                            rows, size = [], 0
        if rows:
            yield pd.DataFrame(rows, columns=_COLUMNS)

    return expand


_COLUMNS = ["project", "download", "day", "rel_path", "length", "content", "archive_path", "readable"]


def archive_members(image_files: DataFrame, keep_bytes: bool = False) -> DataFrame:
    """Member rows of every ``.zip`` image file, plus one ``readable = false`` row per bad archive.

    Each archive is read in the task that scanned it; only member rows leave the Python worker.
    """
    archives = image_files.filter(F.col("rel_path").endswith(".zip")).select(
        "project", "download", "day", "rel_path", "content"
    )
    return archives.mapInPandas(_expand(keep_bytes), MEMBER_SCHEMA)


def bad_archives(image_files: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """Distinct (project, archive path) of archives that cannot be read.

    ``members`` may be the result of ``archive_members`` computed once for several uses.
    """
    members = archive_members(image_files) if members is None else members
    return members.filter(~F.col("readable")).select("project", "rel_path").distinct()


def expand_archives(
    image_files: DataFrame, keep_bytes: bool = False, members: DataFrame | None = None
) -> DataFrame:
    """Loose images and archive members as one file table, a member replacing a loose file.

    One row per (project, download, day, rel_path); ``source`` is ``loose`` or ``archive``.
    ``members`` may be the result of ``archive_members`` computed once for several uses.
    """
    loose = image_files.filter(~F.col("rel_path").endswith(".zip")).select(
        "project", "download", "day", "rel_path", "length",
        (F.col("content") if keep_bytes else F.lit(None).cast("binary")).alias("content"),
        F.lit("loose").alias("source"), F.lit(None).cast("string").alias("archive_path"),
    )
    members = archive_members(image_files, keep_bytes) if members is None else members
    members = members.filter(F.col("readable")).select(
        "project", "download", "day", "rel_path", "length", "content",
        F.lit("archive").alias("source"), "archive_path",
    )
    return prefer_members(loose.unionByName(members))


def prefer_members(files: DataFrame) -> DataFrame:
    """One row per (project, download, day, rel_path): an archive member over a loose file.

    If several archives hold a member at one path, that of the last archive by path counts.
    """
    prefer_member = Window.partitionBy("project", "download", "day", "rel_path").orderBy(
        F.when(F.col("source") == "archive", 0).otherwise(1), F.desc("archive_path")
    )
    return files.withColumn("_rank", F.row_number().over(prefer_member)).filter(F.col("_rank") == 1).drop("_rank")


def index_vignettes(expanded: DataFrame) -> DataFrame:
    """One row per vignette path, from its earliest delivery, keyed by its name's first 15 characters."""
    name = file_name(F.col("rel_path"))
    vigs = expanded.withColumn("name", name).filter(F.col("name").endswith(".vig"))
    first = Window.partitionBy("project", "rel_path").orderBy("download", "day")
    vigs = vigs.withColumn("_rank", F.row_number().over(first)).filter(F.col("_rank") == 1)
    token = F.when(
        F.col("name").contains("_"), F.regexp_extract(F.col("name"), r"^(.*)_[^_]*$", 1)
    ).otherwise(F.regexp_replace(F.col("name"), r"\.vig$", ""))
    return vigs.select(
        "project", "rel_path", "name", second_key(F.col("name")).alias("second_key"), token.alias("token"),
        "length", "archive_path", "content", "download", "day",
    )


INDEX_COLUMNS = ["project", "rel_path", "name", "second_key", "token", "length", "archive_path"]
