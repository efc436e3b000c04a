"""Column names and types shared by every operator."""

from pyspark.sql import types as T

# The twenty box-score measures of a team in one game, in table order.
COUNT_MEASURES = [
    "mts", "pts", "fg2m", "fg2a", "fg3m", "fg3a", "ftm", "fta", "oreb", "dreb",
    "reb", "ast", "stl", "tov", "blk", "blka", "pf", "pfd", "pir",
]
MEASURES = COUNT_MEASURES + ["poss"]
OP_MEASURES = ["op_" + m for m in MEASURES]

GAME_KEYS = ["league", "game_id", "season", "round", "team", "location"]
BOX_COLUMNS = GAME_KEYS + MEASURES
TEAM_SEASON_KEYS = ["league", "season", "team"]

HOME = "home_team"
AWAY = "away_team"

# The 33 efficiency metrics, in report order.
SHOOTING_METRICS = [
    "fg3_pct", "fg2_pct", "ft_pct", "efg_pct", "ts_pct",
    "op_fg3_pct", "op_fg2_pct", "op_efg_pct", "op_ts_pct",
]
REBOUNDING_METRICS = ["oreb_pct", "dreb_pct"]
OFFENSE_METRICS = [
    "fg3_rate", "ft_rate", "ast_rate", "tov_rate", "ast_tov",
    "op_stl_rate", "op_blk_rate", "pfd_rate",
]
DEFENSE_METRICS = [
    "stl_rate", "blk_rate", "op_fg3_rate", "op_ft_rate", "op_ast_rate",
    "op_tov_rate", "op_ast_tov", "pf_rate",
]
RATING_METRICS = ["pts40", "op_pts40", "pace", "ortg", "drtg", "netrtg"]
METRICS = (
    SHOOTING_METRICS + REBOUNDING_METRICS + OFFENSE_METRICS
    + DEFENSE_METRICS + RATING_METRICS
)

# The 13 home/away measures.
VENUE_WIN_MEASURES = ["home_win_pct", "away_win_pct", "win_pct", "home_win_advantage"]
VENUE_RATING_MEASURES = [
    "home_ortg", "home_drtg", "home_netrtg", "away_ortg", "away_drtg", "away_netrtg",
    "home_netrtg_advantage", "home_ortg_advantage", "home_drtg_advantage",
]
VENUE_MEASURES = VENUE_WIN_MEASURES + VENUE_RATING_MEASURES

# Columns of the 37-column season table and the 50-column flagship table.
TEAM_STATS_COLUMNS = TEAM_SEASON_KEYS + ["pts", "op_pts"] + METRICS
TEAM_SEASON_STATS_COLUMNS = TEAM_STATS_COLUMNS + VENUE_MEASURES
ALL_MEASURES = ["pts", "op_pts"] + METRICS + VENUE_MEASURES


def box_score_schema(with_snapshot: bool = False) -> T.StructType:
    """Typed team-game schema; optionally led by the delivered snapshot name."""
    fields = [T.StructField("snapshot", T.StringType())] if with_snapshot else []
    fields += [
        T.StructField("league", T.StringType()),
        T.StructField("game_id", T.StringType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("round", T.IntegerType()),
        T.StructField("team", T.StringType()),
        T.StructField("location", T.StringType()),
    ]
    fields += [T.StructField(m, T.LongType()) for m in COUNT_MEASURES]
    fields.append(T.StructField("poss", T.DoubleType()))
    return T.StructType(fields)


# Header of a CSV snapshot file: the column names the source site uses.
SNAPSHOT_CSV_HEADER = [
    "game_id", "season", "round", "team", "location",
    "MTS", "PTS", "2PM", "2PA", "3PM", "3PA", "FTM", "FTA", "OREB", "DREB", "REB",
    "AST", "STL", "TOV", "BLK", "BLKA", "PF", "PFD", "PIR", "POSS",
]
# Snapshot CSV column -> our column name, in header order.
SNAPSHOT_CSV_RENAMES = dict(
    zip(SNAPSHOT_CSV_HEADER, ["game_id", "season", "round", "team", "location"] + MEASURES)
)


def snapshot_csv_schema() -> T.StructType:
    """Declared schema of a CSV snapshot file, under its own header names."""
    types = {"season": T.IntegerType(), "round": T.IntegerType(), "POSS": T.DoubleType()}
    return T.StructType([
        T.StructField(
            name,
            types.get(name, T.StringType() if name in ("game_id", "team", "location") else T.LongType()),
        )
        for name in SNAPSHOT_CSV_HEADER
    ])
