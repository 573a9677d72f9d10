"""Explicit schemas of the inputs and of the tables the jobs write."""

from __future__ import annotations

from pyspark.sql import types as T

from courtside.functions.columns import MATCH_STATS, PLAYER_STAT_COLUMNS, ROLLED_STATS, SURFACES


def _schema(pairs: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in pairs])


S, L, I, D, DT = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.DateType()

_SERVE_RAW = ["ace", "df", "svpt", "1stIn", "1stWon", "2ndWon", "SvGms", "bpSaved", "bpFaced"]

# Tour-level match files: one match per row, winner and loser side by side.
TOUR_MATCHES = _schema(
    [
        ("tourney_id", S), ("tourney_name", S), ("surface", S), ("draw_size", I),
        ("tourney_level", S), ("tourney_date", S), ("match_num", L),
        ("winner_id", L), ("winner_seed", I), ("winner_entry", S), ("winner_name", S),
        ("winner_hand", S), ("winner_ht", D), ("winner_ioc", S), ("winner_age", D),
        ("loser_id", L), ("loser_seed", I), ("loser_entry", S), ("loser_name", S),
        ("loser_hand", S), ("loser_ht", D), ("loser_ioc", S), ("loser_age", D),
        ("score", S), ("best_of", I), ("round", S), ("minutes", I),
    ]
    + [(f"w_{c}", D) for c in _SERVE_RAW]
    + [(f"l_{c}", D) for c in _SERVE_RAW]
    + [("winner_rank", D), ("winner_rank_points", D), ("loser_rank", D), ("loser_rank_points", D),
       ("source_file", S)]
)

# Qualifying and challenger files: another column order, integer surface codes, ISO dates.
LOWER_TIER_MATCHES = _schema(
    [
        ("tourney_id", S), ("match_num", L), ("date", S), ("surface", I),
        ("tourney_name", S), ("tourney_level", S), ("winner_name", S), ("winner_id", L),
        ("loser_name", S), ("loser_id", L), ("winner_rank", D), ("loser_rank", D),
        ("winner_hand", S), ("loser_hand", S), ("winner_age", D), ("loser_age", D),
        ("score", S), ("round", S), ("best_of", I), ("source_file", S),
    ]
)

PLAYER_REGISTER = _schema(
    [("player_id", L), ("name_first", S), ("name_last", S), ("hand", S), ("dob", S),
     ("ioc", S), ("height", D)]
)

# The stored player table: identity, hand flag, height and 19 statistics.
PLAYER_TABLE = _schema(
    [("id", L), ("name", S), ("hand", I), ("height", D)] + [(c, D) for c in PLAYER_STAT_COLUMNS]
)

PREDICT_REQUESTS = _schema(
    [("request_id", L), ("requested_at", T.TimestampType()), ("received_at", T.TimestampType()),
     ("p1", S), ("p2", S), ("surface", S)]
)

# Cleaned match table written by ingestion.
CLEAN_MATCHES = _schema(
    [
        ("tourney_id", S), ("match_num", L), ("tourney_name", S), ("tourney_level", S),
        ("surface", S), ("match_date", DT), ("winner_id", L), ("winner_name", S),
        ("winner_rank", D), ("loser_id", L), ("loser_name", S), ("loser_rank", D),
    ]
    + [(f"winner_{s}", D) for s in MATCH_STATS]
    + [(f"loser_{s}", D) for s in MATCH_STATS]
    + [("score", S), ("source_file", S)]
)

# Career table: one row per player.
CAREER = _schema(
    [
        ("player_name", S), ("career_start", DT), ("career_end", DT), ("total_matches", L),
        ("total_wins", L), ("career_win_rate", D), ("highest_ranking", D), ("avg_win_rate", D),
    ]
    + [(f"latest_rolling_{s}", D) for s in ROLLED_STATS]
    + [(f"career_avg_player_{s}", D) for s in MATCH_STATS]
    + [("career_avg_rolling_win_rate", D)]
    + [(f"career_avg_rolling_win_rate_{s.lower()}", D) for s in SURFACES]
    + [(f"{s.lower()}_win_rate", D) for s in SURFACES]
    + [("latest_rolling_avg_ace", D), ("avg_ace", D), ("latest_rolling_avg_df", D), ("avg_df", D)]
)
