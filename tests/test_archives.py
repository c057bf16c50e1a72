"""Image archives: odd members on hand-built archives, and plain-Python re-derivations over a table set.

The hand-built archives, including the broken one, are made up for the test.
"""

from __future__ import annotations

import io
import os
import zipfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from moorspark import jobs
from moorspark.plans.views import Views
from moorspark.tables import IMAGE_FILES, tables_from

PROJECT = "uvp6_sn000002lp_2024_ST2_300m"
DELIVERY = ("2024.02", "02-01")


def _zip(members: dict[str, bytes], folders: tuple[str, ...] = ()) -> bytes:
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as archive:
        for folder in folders:
            archive.writestr(zipfile.ZipInfo(folder), b"")
        for name, body in members.items():
            archive.writestr(name, body)
    return packed.getvalue()


@pytest.fixture(scope="module")
def odd_views(spark):
    nested = _zip(
        {"1/20240201-000001_1.vig": b"member!!", "1/20240201-000002_1.vig": b"second", "../outside.vig": b"x",
         "/absolute.vig": b"y"},
        folders=("1/",),
    )
    top = _zip({"20240201-000003.vig": b"top"})
    rows = [
        ("seq1/1/20240201-000001_1.vig", b"loose"),
        ("seq1/images.zip", nested),
        ("seq1/images.zip", nested),
        ("seq2/broken.zip", b"not an archive"),
        ("top.zip", top),
        ("seq3/1/20240201-000004_1.vig", b"plain"),
    ]
    images = [(PROJECT, *DELIVERY, path, len(body), body) for path, body in rows]
    return Views(tables_from(spark, image_files=spark.createDataFrame(images, IMAGE_FILES)))


def test_members_replace_loose_files_and_unsafe_names_are_dropped(odd_views):
    got = {
        (r.rel_path, r.length, r.source, r.archive_path)
        for r in odd_views.expanded.select("rel_path", "length", "source", "archive_path").collect()
    }
    assert got == {
        ("seq1/1/20240201-000001_1.vig", 8, "archive", "seq1/images.zip"),
        ("seq1/1/20240201-000002_1.vig", 6, "archive", "seq1/images.zip"),
        ("20240201-000003.vig", 3, "archive", "top.zip"),
        ("seq3/1/20240201-000004_1.vig", 5, "loose", None),
    }


def test_index_keys_and_tokens(odd_views):
    got = {(r.rel_path, r.second_key, r.token) for r in odd_views.index.collect()}
    assert got == {
        ("seq1/1/20240201-000001_1.vig", "20240201-000001", "20240201-000001"),
        ("seq1/1/20240201-000002_1.vig", "20240201-000002", "20240201-000002"),
        ("20240201-000003.vig", "20240201-000003", "20240201-000003"),
        ("seq3/1/20240201-000004_1.vig", "20240201-000004", "20240201-000004"),
    }


def _safe(name: str) -> bool:
    if name.startswith(("/", "\\")) or (len(name) > 1 and name[1] == ":"):
        return False
    return ".." not in name.replace("\\", "/").split("/")


def _expanded_by_hand(folder: str) -> pd.DataFrame:
    """Loose files and archive members of ``image_files``, read with ``zipfile`` file by file."""
    files = pd.read_parquet(os.path.join(folder, "image_files.parquet"))
    files = files.drop_duplicates(["project", "download", "day", "rel_path"])
    rows = {}
    for rec in files.itertuples(index=False):
        key = (rec.project, rec.download, rec.day)
        if not rec.rel_path.endswith(".zip"):
            rows.setdefault(key + (rec.rel_path,), (rec.length, "loose", None))
            continue
        base = rec.rel_path.rsplit("/", 1)[0] + "/" if "/" in rec.rel_path else ""
        try:
            with zipfile.ZipFile(io.BytesIO(rec.content)) as archive:
                infos = [(i.filename, i.file_size) for i in archive.infolist() if not i.is_dir()]
                for info in archive.infolist():
                    archive.read(info)
        except (zipfile.BadZipFile, OSError, EOFError, ValueError, NotImplementedError):
            continue
        for name, size in infos:
            if _safe(name):
                rows[key + (base + name,)] = (size, "archive", rec.rel_path)
    return pd.DataFrame(
        [(*k, *v) for k, v in rows.items()],
        columns=["project", "download", "day", "rel_path", "length", "source", "archive_path"],
    )


def _as_set(frame: pd.DataFrame) -> set[tuple]:
    return {tuple(None if pd.isna(v) else v for v in row) for row in frame.itertuples(index=False)}


@pytest.fixture(scope="module")
def by_hand(small):
    return _expanded_by_hand(small)


def test_expand_archives_equals_plain_zip_reading(spark, small, by_hand):
    got = jobs.expand_archives(spark, small).toPandas()
    assert len(got) == len(by_hand)
    assert _as_set(got[list(by_hand.columns)]) == _as_set(by_hand)


def _index_by_hand(expanded: pd.DataFrame) -> pd.DataFrame:
    vigs = expanded.assign(name=expanded.rel_path.str.rsplit("/", n=1).str[-1])
    vigs = vigs[vigs.name.str.endswith(".vig")].sort_values(["download", "day"])
    vigs = vigs.drop_duplicates(["project", "rel_path"], keep="first")
    return vigs.assign(second_key=vigs.name.str[:15])


@pytest.fixture(scope="module")
def hand_matches(spark, small, by_hand):
    """Index and by-second matches re-derived with pandas, with the sample frames they use."""
    index = _index_by_hand(by_hand)
    frames = jobs.resample_frames(spark, small).select("project", "config_label", "sample", "token").toPandas()
    seconds = frames.assign(second_key=frames.token.str[:15])[["project", "config_label", "sample", "second_key"]]
    pairs = index.merge(seconds.drop_duplicates(), on=["project", "second_key"])
    pairs = pairs.assign(target=pairs["sample"] + "/1/" + pairs["name"])
    kept = pairs.sort_values("rel_path").drop_duplicates(["project", "config_label", "sample", "target"], keep="last")
    return index, kept


def test_index_and_matches_equal_plain_joins(spark, small, hand_matches):
    index, matches = hand_matches
    got_index = jobs.index_vignettes(spark, small).select("project", "rel_path", "second_key", "length").toPandas()
    assert _as_set(got_index) == _as_set(index[["project", "rel_path", "second_key", "length"]])
    want = matches[["project", "rel_path", "config_label", "sample", "target"]]
    got = jobs.match_vignettes_by_second(spark, small).toPandas()
    assert len(got) == len(want)
    assert _as_set(got[list(want.columns)]) == _as_set(want)


def test_image_reports_equal_pandas(spark, small, hand_matches):
    index, matches = hand_matches
    summary = jobs.sample_summary(spark, small).select(
        "project", "config_label", F.col("filename").alias("sample"), "n_frames"
    ).toPandas()

    per_sample = matches.groupby(["project", "config_label", "sample"]).agg(
        n_images=("rel_path", "nunique"), image_bytes=("length", "sum"), seconds_with_image=("second_key", "nunique")
    ).reset_index()
    want = summary.merge(per_sample, on=["project", "config_label", "sample"], how="left").fillna(0)
    want = want.rename(columns={"n_frames": "frames"})
    columns = ["project", "config_label", "sample", "n_images", "image_bytes", "seconds_with_image", "frames"]
    got = jobs.images_per_sample(spark, small).toPandas()
    assert _as_set(got[columns].astype({c: "int64" for c in columns[3:]})) == _as_set(
        want[columns].astype({c: "int64" for c in columns[3:]})
    )

    matched = set(zip(matches["project"], matches["config_label"], matches["sample"]))
    unmatched = {
        (r.project, r.config_label, r.sample, r.n_frames) for r in summary.itertuples(index=False)
        if (r.project, r.config_label, r.sample) not in matched
    }
    assert _as_set(jobs.unmatched_samples(spark, small).toPandas()) == unmatched

    overview = jobs.project_overview(spark, small).toPandas()
    per_project = index.groupby("project").size()
    for row in overview.itertuples(index=False):
        assert row.n_images == per_project.get(row.project, 0)


def test_orphan_reasons_equal_pandas(spark, small, hand_matches):
    index, matches = hand_matches
    orphans = index[~index.set_index(["project", "rel_path"]).index.isin(
        matches.set_index(["project", "rel_path"]).index
    )]
    frames = jobs.scan_frames(spark, small).select("project", "rel_path", "token").toPandas()
    groups = jobs.config_groups(spark, small).select("project", "rel_path", "config_label").toPandas()
    steps = pd.read_parquet(os.path.join(small, "step_settings.parquet"))
    valid = steps[(steps.step_hours * 3_600_000_000).astype("int64") >= 1_000_000][["project", "config_label"]]
    valid = set(map(tuple, valid.drop_duplicates().to_numpy()))
    frames = frames.assign(second_key=frames.token.str[:15]).merge(groups, on=["project", "rel_path"], how="left")
    dropped = set(zip(*frames[frames.config_label.isna()][["project", "second_key"]].to_numpy().T))
    grouped = frames[frames.config_label.notna()]
    no_step = {
        (p, k) for p, label, k in grouped[["project", "config_label", "second_key"]].to_numpy() if (p, label) not in valid
    }

    def reason(project, key):
        if (project, key) in dropped:
            return "dropped_sequence"
        return "no_step" if (project, key) in no_step else "no_frame"

    want = {(r.project, r.rel_path, r.second_key, reason(r.project, r.second_key)) for r in orphans.itertuples()}
    got = jobs.orphan_vignettes(spark, small).toPandas()
    assert len(got) == len(orphans)
    assert _as_set(got[["project", "rel_path", "second_key", "reason"]]) == want
