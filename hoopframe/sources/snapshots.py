"""Cumulative snapshot deliveries -> the current typed box-score table.

A league-season is delivered as cumulative CSV snapshots named
``<league>/games_stats_<season>_r<rounds>.csv``; every snapshot repeats all
games up to its round, and later deliveries may correct earlier values. The
current table holds, per team-game ``(game_id, team)``, the newest copy.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoopframe.functions.columns import fail_when
from hoopframe.schema import (
    BOX_COLUMNS,
    MEASURES,
    SNAPSHOT_CSV_RENAMES,
    box_score_schema,
    snapshot_csv_schema,
)

# Columns that copies of one team-game carry and that may differ between copies.
_VALUE_COLUMNS = ["league", "season", "round", "location"] + MEASURES


def snapshot_name(league: Column, season: Column, rounds: Column) -> Column:
    """``<league>/games_stats_<season>_r<rounds>.csv``."""
    return F.format_string("%s/games_stats_%d_r%d.csv", league, season, rounds)


def latest_box_scores(snapshots: DataFrame, keep_loaded_at: bool = False, conflicts: str = "fail") -> DataFrame:
    """One row per ``(game_id, team)``: its copy with the latest ``loaded_at``.

    Copies equal in every column count once. Copies sharing the latest
    ``loaded_at`` that differ only where one of them is NULL are the same
    record with a missing cell, and merge column by column into the non-NULL
    value; two different non-NULL values fail the job, naming the key (or,
    with ``conflicts="keep"``, set a ``conflict`` flag). Keys missing from
    newer snapshots are kept from older ones.

    One shuffle, on ``game_id``: a window picks each key's newest copies, and
    joins of a game's sides on ``game_id`` reuse that partitioning. Nearly all
    keys have a single newest copy, which passes as it is; only copies that
    share it are gathered and merged. A key's copies are bounded by its
    deliveries, so no task holds more than one team-game's history per key.
    """
    # Hash-partitioning by game id alone satisfies windows on (game_id, team), and
    # leaves the table partitioned by game: pairing a game's home and away rows
    # then needs no further shuffle.
    key = Window.partitionBy("game_id", "team")
    newest_first = key.orderBy(F.desc("loaded_at"))
    latest = snapshots.where(F.col("loaded_at").isNotNull()).repartition("game_id").select(
        "*", F.rank().over(newest_first).alias("_rank"), F.row_number().over(newest_first).alias("_number"),
        F.count(F.lit(1)).over(newest_first).alias("_copies"),
    ).where(F.col("_rank") == 1)
    flagged = F.coalesce(F.col("conflict"), F.lit(False)) if "conflict" in snapshots.columns else F.lit(False)
    copy = F.struct(*_VALUE_COLUMNS, flagged.alias("conflict"))
    shared = F.col("_copies") > 1
    gathered = latest.withColumn("_shared", F.collect_list(F.when(shared, copy)).over(key)).where(F.col("_number") == 1)
    one = gathered.withColumn("_merged", F.when(shared, F.aggregate("_shared", copy, _merged)))
    # Single copies keep their columns: putting each into a record first took longer than finding it.
    values = [F.when(shared, F.col("_merged")[c]).otherwise(F.col(c)).alias(c) for c in _VALUE_COLUMNS]
    conflict = F.when(shared, F.col("_merged.conflict")).otherwise(flagged)
    kept = ["loaded_at"] if keep_loaded_at else []
    if conflicts == "keep":
        return one.select("game_id", "team", "loaded_at", *values, conflict.alias("conflict")).select(*BOX_COLUMNS, *kept, "conflict")
    merged = one.where(
        fail_when(
            conflict,
            F.concat(
                F.lit("conflicting copies with equal loaded_at for team-game "),
                F.col("game_id"), F.lit(" "), F.col("team"),
            ),
        )
    )
    return merged.select("game_id", "team", "loaded_at", *values).select(*BOX_COLUMNS, *kept)


def _merged(row: Column, copy: Column) -> Column:
    """Two copies of one record: NULLs give way to values, and different values are a conflict."""
    differ = [F.coalesce(row[c] != copy[c], F.lit(False)) for c in _VALUE_COLUMNS]
    return F.struct(
        *[F.greatest(row[c], copy[c]).alias(c) for c in _VALUE_COLUMNS],
        reduce(lambda a, b: a | b, differ, row["conflict"] | copy["conflict"]).alias("conflict"),
    )


# Writer options. On local disks, Hadoop starts a process for every file it makes, and would make a checksum file
# beside each: half the time of a table with many small folders. Other file systems aren't affected.
_NO_CHECKSUM_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}


def write_partitioned(df: DataFrame, path: str, keys=("league", "season"), mode: str = "errorifexists",
                      dynamic: bool = False) -> None:
    """Write ``df`` as Parquet partitioned by ``keys``, a few well-sized files per partition.

    The rebalance hint shuffles rows to their partition's writers; adaptive
    execution coalesces small partitions and splits a skewed one, so a
    league-season holding a large share of the rows is written by several
    tasks instead of one, and small ones do not spray one file per task.
    """
    writer = df.hint("rebalance", *keys).write.mode(mode).options(**_NO_CHECKSUM_FILES)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*keys).parquet(path)


def read_snapshots(snapshots: DataFrame, requests: DataFrame) -> DataFrame:
    """Rows of the snapshot each request names: ``<league>/games_stats_<season>_r<done_rounds>.csv``.

    Repeated requests read their snapshot once; rows equal in all columns
    count once. A requested snapshot without rows fails the job, naming it.
    The check is part of the plan: the missing names are an anti-join whose
    rows raise when evaluated.
    """
    wanted = requests.select(
        snapshot_name(F.col("league"), F.col("season"), F.col("done_rounds")).alias("snapshot")
    ).distinct()
    rows = snapshots.join(wanted, "snapshot", "left_semi").select(
        "snapshot", *BOX_COLUMNS
    ).distinct()
    present = rows.select(F.col("snapshot").alias("_found")).distinct()
    # The check reads the outer side of the join, so it cannot run before it.
    missing = wanted.join(present, wanted["snapshot"] == present["_found"], "left").where(
        fail_when(
            F.col("_found").isNull(), F.concat(F.lit("snapshot not found: "), F.col("snapshot"))
        )
    ).where(F.col("_found").isNull())
    schema = box_score_schema(with_snapshot=True)
    missing_rows = missing.select(
        *[F.lit(None).cast(f.dataType).alias(f.name) if f.name != "snapshot" else F.col("snapshot")
          for f in schema.fields]
    )
    return rows.unionByName(missing_rows)


def read_snapshot_files(spark: SparkSession, root: str, names: list[str]) -> DataFrame:
    """Read CSV snapshot folders ``<root>/<league>/games_stats_<season>_r<rounds>.csv``.

    The schema is declared, never inferred, and a malformed row fails the
    read. A missing snapshot is a ``ValueError`` naming its path. Columns
    are renamed to snake case; ``league`` comes from the folder.
    """
    paths = [f"{root.rstrip('/')}/{n}" for n in names]
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        if not path.getFileSystem(conf).exists(path):
            raise ValueError(f"snapshot not found: {p}")
    df = (
        spark.read.schema(snapshot_csv_schema())
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .csv(paths)
    )
    df = df.withColumnsRenamed(SNAPSHOT_CSV_RENAMES)
    rel = F.regexp_extract(F.input_file_name(), r"([^/]+)/(games_stats_\d+_r\d+\.csv)/[^/]*$", 0)
    return df.select(
        F.regexp_extract(rel, r"^([^/]+)/(games_stats_\d+_r\d+\.csv)", 0).alias("snapshot"),
        F.regexp_extract(rel, r"^([^/]+)/", 1).alias("league"),
        *[c for c in BOX_COLUMNS if c != "league"],
    )


def write_season_files(box: DataFrame, seasons: list[tuple[str, int, str]], root: str, replace: bool = False) -> None:
    """Write league-seasons of ``box`` as header CSV snapshots; ``seasons`` is ``(league, season, name)``.

    One job writes all of them, and each folder is then renamed to ``<root>/<name>``. A snapshot that is there
    already is an error. With ``replace`` it is overwritten, and a finished one holds the file ``_SUCCESS``;
    otherwise a folder is whole as soon as it has its name.
    """
    if not seasons:
        return
    spark = box.sparkSession
    Path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = Path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    root = root.rstrip("/")
    staging = f"{root}/_staging-{uuid.uuid4().hex[:12]}"
    numbers = spark.createDataFrame(
        [(league, season, i) for i, (league, season, _) in enumerate(seasons)], "league string, season int, number int"
    )
    columns = [F.col(ours).alias(theirs) for theirs, ours in SNAPSHOT_CSV_RENAMES.items()]
    numbered = box.join(F.broadcast(numbers), ["league", "season"]).select(*columns, "number")
    numbered.write.options(header=True, **_NO_CHECKSUM_FILES).partitionBy("number").csv(staging)
    staged = {s.getPath().getName() for s in fs.listStatus(Path(staging))}
    for league in {name.rsplit("/", 1)[0] for *_, name in seasons}:
        fs.mkdirs(Path(f"{root}/{league}"))

    def place(i: int) -> None:
        source, target = f"{staging}/number={i}", Path(f"{root}/{seasons[i][2]}")
        has_rows = f"number={i}" in staged
        if fs.exists(target):
            if not replace:
                raise ValueError(f"snapshot already exists: {target.toString()}")
            read = spark.read.schema(snapshot_csv_schema()).option("header", True)
            rows = read.csv(source) if has_rows else spark.createDataFrame([], snapshot_csv_schema())
            rows.coalesce(1).write.mode("overwrite").option("header", True).csv(target.toString())
            return
        if has_rows:
            fs.rename(Path(source), target)
        else:
            fs.mkdirs(target)
        if replace:
            fs.create(Path(target, "_SUCCESS")).close()

    # Renaming takes the driver a few calls for each league-season, which mostly wait for the file system.
    with ThreadPoolExecutor(16) as pool:
        list(pool.map(place, range(len(seasons))))
    fs.delete(Path(staging), True)


def write_box_scores(box: DataFrame, table_path: str, csv_root: str | None = None) -> None:
    """Persist box scores as Parquet partitioned by league and season.

    With ``csv_root``, also write one header CSV snapshot per league-season,
    named ``<league>/games_stats_<season>_r<max round>.csv`` so that
    ``read_snapshot_files`` reads it back.
    """
    write_partitioned(box, table_path, mode="overwrite")
    if csv_root is None:
        return
    stored = box.sparkSession.read.schema(box.schema).parquet(table_path)
    # One row per league-season: bounded by the number of league-seasons, not by games.
    shapes = stored.groupBy("league", "season").agg(F.max("round").alias("rounds")).collect()
    write_season_files(stored, [(r.league, r.season, f"{r.league}/games_stats_{r.season}_r{r.rounds}.csv") for r in shapes], csv_root)


# DuckDB text of the current box-score table over the ``box_snapshots`` view.
LATEST_BOX_SCORES_SQL = """
SELECT any_value(league) FILTER (WHERE league IS NOT NULL) AS league, game_id,
       max(season) AS season, max(round) AS round, team, max(location) AS location,
       max(mts) AS mts, max(pts) AS pts, max(fg2m) AS fg2m, max(fg2a) AS fg2a,
       max(fg3m) AS fg3m, max(fg3a) AS fg3a, max(ftm) AS ftm, max(fta) AS fta,
       max(oreb) AS oreb, max(dreb) AS dreb, max(reb) AS reb, max(ast) AS ast,
       max(stl) AS stl, max(tov) AS tov, max(blk) AS blk, max(blka) AS blka,
       max(pf) AS pf, max(pfd) AS pfd, max(pir) AS pir, max(poss) AS poss
FROM (
  SELECT *, max(loaded_at) OVER (PARTITION BY game_id, team) AS newest
  FROM box_snapshots
) AS s
WHERE loaded_at = newest
GROUP BY game_id, team
"""


# DuckDB text of ``read_snapshots``: rows of the snapshot each request names, equal rows once.
READ_SNAPSHOTS_SQL = """
SELECT DISTINCT snapshot, league, game_id, season, round, team, location, mts, pts, fg2m, fg2a, fg3m, fg3a,
       ftm, fta, oreb, dreb, reb, ast, stl, tov, blk, blka, pf, pfd, pir, poss
FROM box_snapshots
WHERE snapshot IN (SELECT league || '/games_stats_' || season || '_r' || done_rounds || '.csv'
                   FROM scrape_requests)
"""
