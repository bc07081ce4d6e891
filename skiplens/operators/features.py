"""Per-session feature tables: the tree models' lag table, the sequence model's
zero-padded tensor and the label vectors.

Every table is one aggregation keyed by ``session_id`` over plays that were
first reduced to kept slots (lags and horizons 1..10), so a session contributes
at most twenty small structs, and the wide layouts are assembled with array
functions instead of hundreds of pivot columns or joins.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skiplens import schema as S
from skiplens.functions.columns import indicator, min_max_scale

# Behaviour channels that come first in both layouts: the label, the
# "track played to its end" reason, the other skip flags, pauses, seeks and
# shuffle. 'trackdone' is the end reason singled out as channel 2.
BASE_CHANNELS = [
    "skip_2",
    "trackdone_end",
    "skip_1",
    "skip_3",
    "context_switch",
    "no_pause_before_play",
    "short_pause_before_play",
    "long_pause_before_play",
    "hist_user_behavior_n_seekfwd",
    "hist_user_behavior_n_seekback",
    "hist_user_behavior_is_shuffle",
]
TRACKDONE = "trackdone"

# Catalogue features the sequence layout carries for history and target plays.
ACOUSTIC_VECTORS = [f"acoustic_vector_{i}" for i in range(8)]
TRACK_FEATURES = [
    "acousticness",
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
]


def behaviour_channels(vocab: dict[str, list[str]]) -> list[tuple[str, F.Column]]:
    """The history behaviour channels as ``(name, value)``: the eleven base
    channels, then 1/null indicators of context types, of end reasons other
    than 'trackdone' and of start reasons, each in vocabulary rank order."""
    end = "hist_user_behavior_reason_end"
    start = "hist_user_behavior_reason_start"
    out: list[tuple[str, F.Column]] = []
    for name in BASE_CHANNELS:
        if name == "trackdone_end":
            out.append((name, indicator(end, TRACKDONE)))
        else:
            out.append((name, F.col(name)))
    out += [(v, indicator("context_type", v)) for v in vocab.get("context_type", [])]
    out += [(f"{v}_end", indicator(end, v)) for v in vocab.get(end, []) if v != TRACKDONE]
    out += [(f"{v}_start", indicator(start, v)) for v in vocab.get(start, [])]
    return [(n, c.cast("double")) for n, c in out]


def _slot_map(items: F.Column) -> F.Column:
    return F.map_from_entries(items)


def tree_table(history: DataFrame, targets: DataFrame, vocab: dict[str, list[str]], slots: int = S.HISTORY_LEN) -> DataFrame:
    """One row per session with a kept history play:
    ``session_id, shard, history, prior, label``.

    ``history`` has channels x ``slots`` entries; entry ``(c - 1) * slots + lag``
    (1-based) holds channel c at that lag, null when absent. ``prior`` and
    ``label`` hold horizons 1..``slots``. ``history`` rows carry ``slot`` (the
    lag); ``targets`` rows carry ``slot`` (the horizon), ``percent_total`` and
    ``skip_2``.
    """
    channels = behaviour_channels(vocab)
    n_ch = len(channels)
    # History plays are already together by session, so their wide arrays stay in place.
    h = history.filter(F.col("slot").between(1, slots)).groupBy("session_id").agg(
        F.max("shard").alias("shard"),
        F.collect_list(F.struct(F.col("slot").alias("k"), F.array(*[c for _, c in channels]).alias("v"))).alias("hs"),
    )
    target = F.struct(F.col("slot").alias("k"), F.col("percent_total").alias("p"), F.col("skip_2").cast("int").alias("l"))
    t = targets.filter(F.col("slot").between(1, slots)).groupBy("session_id").agg(F.collect_list(target).alias("ts"))
    per_session = h.join(t, "session_id", "left")
    hm = _slot_map(F.transform("hs", lambda x: F.struct(x["k"], x["v"])))
    tm = _slot_map(F.transform("ts", lambda x: F.struct(x["k"], F.struct(x["p"].alias("p"), x["l"].alias("l")))))
    # One array of channel values per lag (nulls where the lag is absent), zipped
    # channel by channel and flattened: channel-major order with ten lags each.
    blank = F.array_repeat(F.lit(None).cast("double"), n_ch)
    lags = [F.coalesce(F.try_element_at(hm, F.lit(lag)), blank).alias(f"l{lag}") for lag in range(1, slots + 1)]
    flat = F.flatten(
        F.transform(F.arrays_zip(*lags), lambda x: F.array(*[x[f"l{lag}"] for lag in range(1, slots + 1)]))
    )
    horizons = F.sequence(F.lit(1), F.lit(slots))
    return per_session.select(
        "session_id",
        F.col("shard").cast("int"),
        flat.cast("array<double>").alias("history"),
        F.transform(horizons, lambda k: F.try_element_at(tm, k)["p"]).cast("array<double>").alias("prior"),
        F.transform(horizons, lambda k: F.try_element_at(tm, k)["l"]).cast("array<int>").alias("label"),
    )


def tree_feature_names(vocab: dict[str, list[str]], slots: int = S.HISTORY_LEN) -> list[str]:
    """Names of the tree model's inputs in vector order: ``<channel>_<lag>`` for
    history entries, then ``percent_total`` for the horizon's prior."""
    return [f"{name}_{lag}" for name, _ in behaviour_channels(vocab) for lag in range(1, slots + 1)] + [
        "percent_total"
    ]


def label_table(split: DataFrame, horizon: int = S.HORIZON) -> DataFrame:
    """Per session with history: ``labels`` at horizons 1..``horizon`` (0 where
    absent or unlabelled) and ``mask`` (true where a labelled target sits)."""
    item = F.struct(F.col("slot").alias("k"), F.col("skip_2").cast("int").alias("l"))
    kept = ~F.col("is_history") & F.col("slot").between(1, horizon)
    per_session = split.groupBy("session_id").agg(
        F.max(F.col("is_history").cast("int")).alias("_has_history"),
        F.collect_list(F.when(kept, item)).alias("items"),
    )
    m = _slot_map(F.transform("items", lambda x: F.struct(x["k"], x["l"])))
    horizons = F.sequence(F.lit(1), F.lit(horizon))
    return per_session.filter(F.col("_has_history") == 1).select(
        "session_id",
        F.transform(horizons, lambda k: F.coalesce(F.try_element_at(m, k), F.lit(0))).cast("array<int>").alias(
            "labels"
        ),
        F.transform(horizons, lambda k: F.try_element_at(m, k).isNotNull()).alias("mask"),
    )


@dataclass
class SequenceLayout:
    """The channel order of the sequence tensor, with the vocabularies and the
    scaling ranges it was built with (saved beside every sequence model)."""

    vocab: dict[str, list[str]]
    ranges: dict[str, tuple]
    steps: int = S.HISTORY_LEN
    channels: list[tuple[str, str]] = field(default_factory=list)

    def __post_init__(self):
        if not self.channels:
            self.channels = sequence_channels(self.vocab)

    def to_json(self) -> dict:
        return {
            "vocab": self.vocab,
            "ranges": {k: list(v) for k, v in self.ranges.items()},
            "steps": self.steps,
            "channels": [list(c) for c in self.channels],
        }

    @classmethod
    def from_json(cls, data: dict) -> "SequenceLayout":
        return cls(
            vocab=data["vocab"],
            ranges={k: tuple(v) for k, v in data["ranges"].items()},
            steps=data["steps"],
            channels=[tuple(c) for c in data["channels"]],
        )


def sequence_channels(vocab: dict[str, list[str]]) -> list[tuple[str, str]]:
    """``(name, half)`` of every tensor channel in order; half is 'h' for values
    of the history play at a lag and 't' for the target play at a horizon.

    Behaviour channels come first, then the target's prior, 24 hour flags, the
    premium flag, acoustic vectors of both halves, and the catalogue features
    of both halves.
    """
    out = [(name, "h") for name, _ in behaviour_channels(vocab)]
    out.append(("percent_total", "t"))
    out += [(f"hour_{h}", "h") for h in range(24)]
    out.append(("premium", "h"))
    out += [(c, "h") for c in ACOUSTIC_VECTORS]
    out += [(c, "t") for c in ACOUSTIC_VECTORS]
    out += [("duration", "h"), ("duration", "t"), ("beat_strength", "t"), ("beat_strength", "h")]
    for c in ["tempo", "release_year", "us_popularity_estimate"]:
        out += [(c, "h"), (c, "t")]
    out += [(c, "h") for c in TRACK_FEATURES]
    out += [(c, "t") for c in TRACK_FEATURES]
    return out


def _track_value(name: str, ranges: dict[str, tuple]) -> F.Column:
    if name in S.SCALED_FEATURES:
        return min_max_scale(name, *ranges.get(name, (None, None)))
    return F.col(name).cast("double")


def sequence_table(
    plays: DataFrame, layout: SequenceLayout, tasks: int | None = None, also: dict[str, F.Column] | None = None
) -> DataFrame:
    """One row per session with a history play: ``session_id, shard, tensor``.

    ``plays`` holds both halves with ``is_history``, ``slot``, catalogue columns
    and ``percent_total``. ``tensor`` has ``steps`` rows of len(channels) values;
    step s holds the history play at lag ``steps + 1 - s`` and the target at
    horizon ``steps + 1 - s``, so history runs oldest to newest, targets run
    backwards, and both are padded on the left. Missing values are 0. ``tasks`` sets how many
    tasks share the sessions; ``also`` names further aggregates of a session's plays.
    """
    steps = layout.steps
    h_names = [n for n, half in layout.channels if half == "h"]
    t_names = [n for n, half in layout.channels if half == "t"]
    behaviour = dict(behaviour_channels(layout.vocab))

    def h_value(name: str) -> F.Column:
        if name in behaviour:
            return behaviour[name]
        if name.startswith("hour_"):
            return indicator("hour_of_day", int(name[5:])).cast("double")
        if name == "premium":
            return F.col("premium").cast("double")
        return _track_value(name, layout.ranges)

    def t_value(name: str) -> F.Column:
        if name == "percent_total":
            return F.col("percent_total").cast("double")
        return _track_value(name, layout.ranges)

    # Each play fills the channels of its own half and leaves the others null,
    # so one step is the element-wise merge of a history row and a target row.
    hist = F.col("is_history")
    width = len(layout.channels)
    cells = F.array(
        *[
            (F.when(hist, h_value(n)) if half == "h" else F.when(~hist, t_value(n))).cast("double")
            for n, half in layout.channels
        ]
    )
    item = F.struct(F.col("slot").alias("k"), cells.alias("v"))
    kept = F.col("slot").between(1, steps)
    # Plays move before their channels are laid out, which makes them several times wider.
    per_session = (
        plays.repartition(*([tasks] if tasks else []), "session_id")
        .groupBy("session_id")
        .agg(
            F.max(F.when(hist, F.col("shard"))).alias("shard"),
            F.max(hist.cast("int")).alias("_has_history"),
            F.collect_list(F.when(hist & kept, item)).alias("hs"),
            F.collect_list(F.when(~hist & kept, item)).alias("ts"),
            *[value.alias(name) for name, value in (also or {}).items()],
        )
        .filter(F.col("_has_history") == 1)
    )
    hm = _slot_map(F.col("hs"))
    tm = _slot_map(F.col("ts"))
    blank = F.array_repeat(F.lit(None).cast("double"), width)

    def step(s):
        k = F.lit(steps + 1) - s
        hv = F.coalesce(F.try_element_at(hm, k), blank)
        tv = F.coalesce(F.try_element_at(tm, k), blank)
        return F.zip_with(hv, tv, lambda a, b: F.coalesce(a, b, F.lit(0.0)))

    tensor = F.transform(F.sequence(F.lit(1), F.lit(steps)), step)
    return per_session.select("session_id", F.col("shard").cast("int"), tensor.alias("tensor"), *(also or {}))
