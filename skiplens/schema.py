"""Column names, types and feature layouts shared by every job.

Input tables are read by column *name* and cast to the types below, so files
whose columns come in another order, or carry extra columns, give the same
result.
"""

from __future__ import annotations

# Play log (labelled training plays and the observed history of unlabelled
# sessions share this layout).
PLAY_COLUMNS: list[tuple[str, str]] = [
    ("session_id", "string"),
    ("session_position", "int"),
    ("session_length", "int"),
    ("track_id_clean", "string"),
    ("skip_1", "boolean"),
    ("skip_2", "boolean"),
    ("skip_3", "boolean"),
    ("not_skipped", "boolean"),
    ("context_switch", "int"),
    ("no_pause_before_play", "int"),
    ("short_pause_before_play", "int"),
    ("long_pause_before_play", "int"),
    ("hist_user_behavior_n_seekfwd", "int"),
    ("hist_user_behavior_n_seekback", "int"),
    ("hist_user_behavior_is_shuffle", "boolean"),
    ("hour_of_day", "int"),
    ("date", "date"),
    ("premium", "boolean"),
    ("context_type", "string"),
    ("hist_user_behavior_reason_start", "string"),
    ("hist_user_behavior_reason_end", "string"),
    ("shard", "int"),
]
PLAY_KEY = ["session_id", "session_position"]

# The three free-text category columns; each one has a vocabulary of the same name.
CATEGORY_COLUMNS = [
    "context_type",
    "hist_user_behavior_reason_start",
    "hist_user_behavior_reason_end",
]

# Unlabelled second halves to predict.
TARGET_COLUMNS: list[tuple[str, str]] = [
    ("session_id", "string"),
    ("session_length", "int"),
    ("track_id_clean", "string"),
    ("session_position", "int"),
    ("shard", "int"),
]

# Scores already produced by models for the unlabelled targets.
SCORE_COLUMNS: list[tuple[str, str]] = [
    ("session_id", "string"),
    ("session_position", "int"),
    ("model", "string"),
    ("prediction", "double"),
]

# Models whose scores are blended: the sum of five bagged tree probabilities and
# three sequence models.
TREE_MODEL = "trees"
SEQUENCE_MODELS = ["seq_5", "seq_6", "seq_7"]
BLEND_MODELS = [TREE_MODEL, *SEQUENCE_MODELS]
TREE_BAGS = 5

# Track catalogue: audio features per track.
CATALOG_COLUMNS: list[tuple[str, str]] = [
    ("track_id", "string"),
    ("duration", "double"),
    ("release_year", "int"),
    ("us_popularity_estimate", "double"),
    ("acousticness", "double"),
    ("beat_strength", "double"),
    ("bounciness", "double"),
    ("danceability", "double"),
    ("energy", "double"),
    ("flatness", "double"),
    ("instrumentalness", "double"),
    ("liveness", "double"),
    ("mechanism", "double"),
    ("organism", "double"),
    ("speechiness", "double"),
    ("valence", "double"),
    ("dyn_range_mean", "double"),
    ("loudness", "double"),
    ("tempo", "double"),
    ("time_signature", "int"),
    ("key", "int"),
    ("acoustic_vector_0", "double"),
    ("acoustic_vector_1", "double"),
    ("acoustic_vector_2", "double"),
    ("acoustic_vector_3", "double"),
    ("acoustic_vector_4", "double"),
    ("acoustic_vector_5", "double"),
    ("acoustic_vector_6", "double"),
    ("acoustic_vector_7", "double"),
    ("mode", "string"),
]

PRIOR_COLUMNS: list[tuple[str, str]] = [("track_id", "string"), ("percent_total", "double")]
VOCAB_COLUMNS: list[tuple[str, str]] = [("vocabulary", "string"), ("line_no", "int"), ("value", "string")]
JOURNAL_COLUMNS: list[tuple[str, str]] = [
    ("shard", "int"),
    ("blend", "int"),
    ("finished_at", "timestamp"),
    ("status", "string"),
]

# Catalogue columns min-max scaled for the sequence model, in this order.
SCALED_FEATURES = [
    "release_year",
    "us_popularity_estimate",
    "dyn_range_mean",
    "flatness",
    "duration",
    "loudness",
    "tempo",
    "time_signature",
]

# The nineteen numeric catalogue features whose correlations are profiled.
CORRELATION_FEATURES = [
    "acousticness",
    "beat_strength",
    "bounciness",
    "danceability",
    "dyn_range_mean",
    "energy",
    "flatness",
    "instrumentalness",
    "liveness",
    "loudness",
    "mechanism",
    "organism",
    "speechiness",
    "time_signature",
    "valence",
    "release_year",
    "us_popularity_estimate",
    "duration",
    "tempo",
]

# Slots per half kept by the feature tables: ten lags of history, ten horizons.
HISTORY_LEN = 10
HORIZON = 10

# Day names used by the weekday features, Monday first.
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def column_names(columns: list[tuple[str, str]]) -> list[str]:
    return [name for name, _ in columns]
