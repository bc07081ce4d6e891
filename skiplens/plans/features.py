"""Feature jobs: time features, category counts, label vectors, the tree lag
table, per-horizon training sets and the sequence tensor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skiplens import schema as S
from skiplens.functions.columns import indicator_array, weekday_name
from skiplens.operators import cleaning, features, sessions
from skiplens.plans.catalog import attach_track_features, collect_ranges, feature_ranges
from skiplens.plans.common import (
    CLEAN_PLAYS_CTE,
    SPLIT_CTE,
    VOCABULARY_CTE,
    clean_play_log,
    clean_track_catalog,
    split_play_log,
    vocabularies,
)
from skiplens.plans.evaluation import with_prior
from skiplens.sources import tables


def play_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean play's weekday name, 24 hour indicators and 7 weekday
    indicators (1 for the play's hour or day, else null)."""
    clean = clean_play_log(spark, data_dir)
    day = weekday_name("date")
    return clean.select(
        "session_id",
        "session_position",
        day.alias("weekday"),
        indicator_array("hour_of_day", list(range(24))).alias("hour_flags"),
        indicator_array(day, S.WEEKDAYS).alias("weekday_flags"),
    )


PLAY_TIME_FEATURES_SQL = f"""
WITH {CLEAN_PLAYS_CTE}
SELECT session_id, session_position, dayname(date) AS weekday,
       list_transform(range(24), lambda h: CASE WHEN hour_of_day = h THEN 1 END) AS hour_flags,
       list_transform(['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'],
                      lambda d: CASE WHEN dayname(date) = d THEN 1 END) AS weekday_flags
FROM clean
"""


def session_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session with history, vocabulary and value: how many history plays
    carry that cleaned category. Values outside the vocabulary are not counted."""
    vocab = vocabularies(spark, data_dir)
    history = clean_play_log(spark, data_dir).filter(sessions.is_history_expr())
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("vocabulary"),
                    F.when(F.col(c).isin(vocab[c]), F.col(c)).alias("value"),
                )
                for c in S.CATEGORY_COLUMNS
            ]
        )
    )
    values = history.select("session_id", stacked.alias("_v")).select("session_id", "_v.vocabulary", "_v.value")
    return (
        values.filter(F.col("value").isNotNull())
        .groupBy("session_id", "vocabulary", "value")
        .agg(F.count(F.lit(1)).cast("long").alias("n"))
    )


SESSION_CATEGORY_COUNTS_SQL = f"""
WITH {SPLIT_CTE}, {VOCABULARY_CTE.strip()},
vals AS (
  SELECT session_id, 'context_type' AS vocabulary, context_type AS value FROM split WHERE is_history
  UNION ALL SELECT session_id, 'hist_user_behavior_reason_start', hist_user_behavior_reason_start FROM split WHERE is_history
  UNION ALL SELECT session_id, 'hist_user_behavior_reason_end', hist_user_behavior_reason_end FROM split WHERE is_history
)
SELECT session_id, vals.vocabulary, vals.value, CAST(count(*) AS BIGINT) AS n
FROM vals JOIN vocab ON vals.vocabulary = vocab.vocabulary AND vals.value = vocab.value
GROUP BY 1, 2, 3
"""


def label_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session with history, its ten target labels in horizon order (0 for
    no play or no label) and the mask of real labels."""
    return features.label_table(split_play_log(spark, data_dir))


LABEL_VECTORS_SQL = f"""
WITH {SPLIT_CTE},
sess AS (SELECT DISTINCT session_id FROM split WHERE is_history),
grid AS (SELECT session_id, k FROM sess, (SELECT unnest(range(1, 11)) AS k) r),
cells AS (
  SELECT g.session_id, g.k, CAST(s.skip_2 AS INT) AS l
  FROM grid g LEFT JOIN split s ON s.session_id = g.session_id AND NOT s.is_history AND s.slot = g.k
)
SELECT session_id, list(coalesce(l, 0) ORDER BY k) AS labels, list(l IS NOT NULL ORDER BY k) AS mask
FROM cells GROUP BY session_id
"""


def labelled_halves(spark: SparkSession, data_dir: str, shards: list[int] | None = None) -> tuple[DataFrame, DataFrame]:
    """History and target plays of the labelled log, or of its sessions near ``shards``,
    targets with their prior."""
    return halves_with_prior(spark, data_dir, split_play_log(spark, data_dir, shards))


def halves_with_prior(spark: SparkSession, data_dir: str, split: DataFrame) -> tuple[DataFrame, DataFrame]:
    history = split.filter(F.col("is_history"))
    targets = with_prior(split.filter(~F.col("is_history")), tables.read_track_prior(spark, data_dir))
    return history, targets


def unlabelled_halves(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """History plays of unlabelled sessions (cleaned like the labelled log) and
    their distinct targets with the prior, each with its lag or horizon slot."""
    history = sessions.split_halves(clean_play_log(spark, data_dir, "scoring_history")).filter(F.col("is_history"))
    targets = cleaning.distinct_targets(tables.read_scoring_targets(spark, data_dir))
    with_totals = sessions.with_session_totals(targets, {"_n": F.count(F.lit(1)), "_length": F.max("session_length")})
    targets = with_totals.select(
        *targets.columns,
        (F.col("session_position") - (F.col("_length") - F.col("_n"))).cast("int").alias("slot"),
        F.lit(False).alias("is_history"),
        F.lit(None).cast("boolean").alias("skip_2"),
    )
    return history, with_prior(targets, tables.read_track_prior(spark, data_dir))


def tree_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per session with history: 39 behaviour channels at lags 1..10
    (null where absent), each horizon's track prior and each horizon's label."""
    history, targets = labelled_halves(spark, data_dir)
    return features.tree_table(history, targets, vocabularies(spark, data_dir))


TREE_FEATURE_TABLE_SQL = f"""
WITH {SPLIT_CTE}, {VOCABULARY_CTE.strip()},
n_ctx AS (SELECT count(*) AS n FROM vocab WHERE vocabulary = 'context_type'),
end_rank AS (
  SELECT value, row_number() OVER (ORDER BY rank) AS r FROM vocab
  WHERE vocabulary = 'hist_user_behavior_reason_end' AND value <> 'trackdone'
),
n_end AS (SELECT count(*) AS n FROM end_rank),
n_start AS (SELECT count(*) AS n FROM vocab WHERE vocabulary = 'hist_user_behavior_reason_start'),
hist AS (SELECT * FROM split WHERE is_history AND slot BETWEEN 1 AND 10),
cells AS (
  SELECT session_id, 1 AS c, slot, CAST(skip_2 AS DOUBLE) AS v FROM hist
  UNION ALL SELECT session_id, 2, slot, CASE WHEN hist_user_behavior_reason_end = 'trackdone' THEN 1.0 END FROM hist
  UNION ALL SELECT session_id, 3, slot, CAST(skip_1 AS DOUBLE) FROM hist
  UNION ALL SELECT session_id, 4, slot, CAST(skip_3 AS DOUBLE) FROM hist
  UNION ALL SELECT session_id, 5, slot, CAST(context_switch AS DOUBLE) FROM hist
  UNION ALL SELECT session_id, 6, slot, CAST(no_pause_before_play AS DOUBLE) FROM hist
  UNION ALL SELECT session_id, 7, slot, CAST(short_pause_before_play AS DOUBLE) FROM hist
  UNION ALL SELECT session_id, 8, slot, CAST(long_pause_before_play AS DOUBLE) FROM hist
  UNION ALL SELECT session_id, 9, slot, CAST(hist_user_behavior_n_seekfwd AS DOUBLE) FROM hist
  UNION ALL SELECT session_id, 10, slot, CAST(hist_user_behavior_n_seekback AS DOUBLE) FROM hist
  UNION ALL SELECT session_id, 11, slot, CAST(hist_user_behavior_is_shuffle AS DOUBLE) FROM hist
  UNION ALL SELECT h.session_id, 11 + v.rank, h.slot, 1.0 FROM hist h
    JOIN vocab v ON v.vocabulary = 'context_type' AND h.context_type = v.value
  UNION ALL SELECT h.session_id, 11 + (SELECT n FROM n_ctx) + e.r, h.slot, 1.0 FROM hist h
    JOIN end_rank e ON h.hist_user_behavior_reason_end = e.value
  UNION ALL SELECT h.session_id, 11 + (SELECT n FROM n_ctx) + (SELECT n FROM n_end) + v.rank, h.slot, 1.0 FROM hist h
    JOIN vocab v ON v.vocabulary = 'hist_user_behavior_reason_start' AND h.hist_user_behavior_reason_start = v.value
),
sess AS (SELECT session_id, max(shard) AS shard FROM hist GROUP BY session_id),
n_channels AS (SELECT 11 + (SELECT n FROM n_ctx) + (SELECT n FROM n_end) + (SELECT n FROM n_start) AS n),
grid AS (
  SELECT s.session_id, i FROM sess s, (SELECT unnest(range(1, (SELECT n FROM n_channels) * 10 + 1)) AS i) r
),
history AS (
  SELECT g.session_id, list(c.v ORDER BY g.i) AS history
  FROM grid g LEFT JOIN cells c ON c.session_id = g.session_id AND (c.c - 1) * 10 + c.slot = g.i
  GROUP BY g.session_id
),
tgt AS (
  SELECT s.session_id, s.slot, p.percent_total, CAST(s.skip_2 AS INT) AS l
  FROM split s LEFT JOIN track_prior p ON s.track_id_clean = p.track_id
  WHERE NOT s.is_history AND s.slot BETWEEN 1 AND 10
),
hgrid AS (SELECT s.session_id, k FROM sess s, (SELECT unnest(range(1, 11)) AS k) r),
tl AS (
  SELECT g.session_id, list(t.percent_total ORDER BY g.k) AS prior, list(t.l ORDER BY g.k) AS label
  FROM hgrid g LEFT JOIN tgt t ON t.session_id = g.session_id AND t.slot = g.k GROUP BY g.session_id
)
SELECT s.session_id, CAST(s.shard AS INT) AS shard, CAST(h.history AS DOUBLE[]) AS history,
       CAST(tl.prior AS DOUBLE[]) AS prior, CAST(tl.label AS INT[]) AS label
FROM sess s JOIN history h USING (session_id) JOIN tl USING (session_id)
"""


def training_rows(table: DataFrame) -> DataFrame:
    """Per horizon k, the sessions labelled at k with their label, prior k and
    history, as one horizon model's training set."""
    exploded = table.select(
        "session_id", "shard", "history", "prior", F.posexplode("label").alias("_i", "label")
    ).filter(F.col("label").isNotNull())
    return exploded.select(
        (F.col("_i") + 1).cast("int").alias("horizon"),
        "session_id",
        "shard",
        F.col("label").cast("int"),
        F.element_at("prior", F.col("_i") + 1).alias("prior"),
        "history",
    )


def horizon_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tree models' training rows, one per horizon and labelled session."""
    return training_rows(tree_feature_table(spark, data_dir))


HORIZON_TRAINING_ROWS_SQL = (
    TREE_FEATURE_TABLE_SQL.rstrip().replace(
        "SELECT s.session_id, CAST(s.shard AS INT) AS shard, CAST(h.history AS DOUBLE[]) AS history,",
        ", tft AS (\nSELECT s.session_id, CAST(s.shard AS INT) AS shard, CAST(h.history AS DOUBLE[]) AS history,",
    )
    + """
)
SELECT CAST(k AS INT) AS horizon, session_id, shard, label[k] AS label, prior[k] AS prior, history
FROM tft, (SELECT unnest(range(1, 11)) AS k) r
WHERE label[k] IS NOT NULL
"""
)


def sequence_inputs(
    spark: SparkSession, data_dir: str, history: DataFrame, targets: DataFrame, layout: features.SequenceLayout
) -> DataFrame:
    """Both halves with the catalogue features of their track, as tensors read them."""
    cols = ["session_id", "shard", "is_history", "slot", "track_id_clean", "percent_total"]
    hist = history.withColumn("percent_total", F.lit(None).cast("double"))
    base_h = hist.select(*cols, *[c for c in S.column_names(S.PLAY_COLUMNS) if c not in cols])
    base_t = targets.select(*cols)
    plays = base_h.unionByName(base_t, allowMissingColumns=True)
    return with_layout_features(spark, data_dir, plays, layout)


def with_layout_features(spark: SparkSession, data_dir: str, plays: DataFrame, layout: features.SequenceLayout) -> DataFrame:
    """Attach the catalogue features that are channels of ``layout``."""
    columns = sorted({n for n, _ in layout.channels} & set(S.column_names(S.CATALOG_COLUMNS)))
    return attach_track_features(plays, clean_track_catalog(spark, data_dir), columns)


def sequence_layout(spark: SparkSession, data_dir: str) -> features.SequenceLayout:
    """The tensor layout with the frozen vocabularies and catalogue ranges."""
    ranges = collect_ranges(feature_ranges(clean_track_catalog(spark, data_dir)))
    return features.SequenceLayout(vocab=vocabularies(spark, data_dir), ranges=ranges)


def sequence_tensor_table(spark: SparkSession, data_dir: str, layout: features.SequenceLayout | None = None) -> DataFrame:
    """Per session with history, the zero-padded 10 x 119 tensor of history
    and target channels, with min-max scaled track features."""
    layout = layout or sequence_layout(spark, data_dir)
    history, targets = labelled_halves(spark, data_dir)
    return features.sequence_table(sequence_inputs(spark, data_dir, history, targets, layout), layout)
