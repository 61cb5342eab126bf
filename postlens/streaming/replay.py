"""Replay archived posts as a feed of files in arrival order, to run the streaming jobs over them."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.dates import ts_lit
from postlens.sinks.tables import file_system, path_exists, rename

ARRIVAL = ("ingested_at", "id", "source")
WAVE_GAP_MS = 100_000_000  # between the file times of two waves; each wave may hold as many files


def land_wave(posts: DataFrame, feed: str, index: int) -> None:
    """Land posts as wave ``index`` of the folder ``feed``.

    Several tasks write the wave, each one stretch of the arrival order; posts
    equal in it share a file. File times rise in the same order, since a stream
    takes files by their time.
    """
    path = _wave_path(feed, index)
    posts.repartitionByRange(*ARRIVAL).sortWithinPartitions(*ARRIVAL).write.parquet(path)
    _stamp(posts, path, index)


def land_waves(posts: DataFrame, feed: str, bounds: Sequence[str]) -> Iterator[int]:
    """Land posts in waves that end at the rising instants ``bounds``; yields the number of each wave once it has landed.

    All posts are sorted and written once, out of the feed's sight, however
    many waves there are. A wave lands when its folder moves into the feed.
    """
    spark, waiting = posts.sparkSession, f"{feed}/waiting"
    wave = sum((F.col("ingested_at") >= ts_lit(b)).cast("int") for b in bounds) if bounds else F.lit(0)
    (posts.withColumn("wave", wave).where("wave IS NOT NULL").repartitionByRange(*ARRIVAL)
     .sortWithinPartitions("wave", *ARRIVAL).write.partitionBy("wave").parquet(waiting))
    for i in range(len(bounds) + 1):
        if path_exists(spark, f"{waiting}/wave={i}"):
            _stamp(posts, f"{waiting}/wave={i}", i)
            rename(spark, f"{waiting}/wave={i}", _wave_path(feed, i))
        else:
            land_wave(posts.limit(0), feed, i)
        yield i


def _wave_path(feed: str, index: int) -> str:
    return f"{feed}/wave-{index:05d}"


def _stamp(posts: DataFrame, path: str, index: int) -> None:
    """Give the files of wave ``index`` rising times."""
    fs, folder = file_system(posts.sparkSession, path)
    files = sorted((s.getPath() for s in fs.listStatus(folder) if s.getPath().getName().startswith("part-")), key=str)
    for i, file in enumerate(files):
        fs.setTimes(file, WAVE_GAP_MS * (index + 1) + i, -1)
