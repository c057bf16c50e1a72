"""Particle sizes from frame payloads, calibrated per camera."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One particle: its area in pixels and its grey level.
PARTICLE = r"^([0-9]{1,9}),[0-9]{1,9}\z"
SAMPLE_KEY = ["project", "config_label", "sample"]


def _usable(value: Column) -> Column:
    return value.isNotNull() & ~F.isnan(value) & (value > 0) & (value < F.lit(math.inf))


def particle_areas(payload: Column) -> Column:
    """Areas above 0 of the particles listed after the first ``:`` of a payload, as ``area,grey;area,grey``."""
    after = F.when(F.contains(payload, F.lit(":")), F.substring(payload, F.instr(payload, ":") + 1, F.length(payload)))
    pieces = F.filter(F.split(after, ";"), lambda x: x.rlike(PARTICLE))
    return F.filter(F.transform(pieces, lambda x: F.substring_index(x, ",", 1).cast("long")), lambda x: x > 0)


def size_spectra(sample_frames: DataFrame, calibration: DataFrame) -> DataFrame:
    """Particles per litre by sample and size class.

    A particle of ``area`` pixels covers aa * area^exp mm²; class k holds those whose circle of equal surface is 2^k to
    below 2^(k+1) µm wide.  The volume of a sample is that of all its frames.  Projects without a full calibration
    have no rows.  Equal areas are counted first, so sizes are worked out once for each area of a sample.
    """
    cameras = calibration.filter(_usable(F.col("aa")) & _usable(F.col("exp")) & _usable(F.col("volimage"))).select("project", "aa", "exp", "volimage")
    frames = sample_frames.groupBy(*SAMPLE_KEY).agg(F.count("*").alias("_frames"))
    areas = sample_frames.select(*SAMPLE_KEY, F.explode(particle_areas(F.col("payload"))).alias("_area"))
    areas = areas.groupBy(*SAMPLE_KEY, "_area").agg(F.count("*").alias("_n")).join(cameras, "project")
    diameter = 2000 * F.sqrt(F.col("aa") * F.pow(F.col("_area").cast("double"), F.col("exp")) / math.pi)
    size_class = F.floor(F.log2(diameter)).try_cast("int")
    spectra = areas.groupBy(*SAMPLE_KEY, "volimage", size_class.alias("size_class")).agg(F.sum("_n").alias("n_particles"))
    litres = F.col("volimage") * F.col("_frames")
    return spectra.join(frames, SAMPLE_KEY).select(*SAMPLE_KEY, "size_class", "n_particles", litres.alias("litres"), (F.col("n_particles") / litres).alias("per_litre"))
