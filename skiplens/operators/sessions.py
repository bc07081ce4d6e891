"""Session structure: history and target halves, slots, holdout and shard samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skiplens import schema as S
from skiplens.session import stored


def is_history_expr() -> F.Column:
    """A play is history when ``2 * session_position <= session_length``: an odd
    session gives its extra play to the targets, a one-play session has no history."""
    return 2 * F.col("session_position") <= F.col("session_length")


def with_session_totals(df: DataFrame, totals: dict[str, F.Column]) -> DataFrame:
    """Attach per-session aggregates (``name -> aggregate``) to every row.

    Plays that were cleaned are already together by session, so this moves no rows;
    others move once. What a task holds of a session spills to disk, so a very long
    session takes time but no more memory.
    """
    session = Window.partitionBy("session_id")
    known = df.filter(F.col("session_id").isNotNull())
    return known.select("*", *[expr.over(session).alias(name) for name, expr in totals.items()])


def split_halves(clean: DataFrame) -> DataFrame:
    """Add ``is_history``, ``half_size`` (N), ``slot`` and ``has_history``.

    N counts the session's plays in the same half. The slot is the lag
    ``N - session_position + 1`` for history (1 = latest) and the horizon
    ``session_position - (session_length - N)`` for targets (1 = first). With
    gaps in positions slots differ from row numbers and may leave 1..10.

    Both counts are per-session totals (see :func:`with_session_totals`).
    """
    hist = is_history_expr()
    df = with_session_totals(
        clean.withColumn("is_history", hist),
        {"_n_history": F.sum(hist.cast("int")), "_n_all": F.count(F.lit(1))},
    ).select(*clean.columns, "is_history", "_n_history", "_n_all")
    half = F.when(F.col("is_history"), F.col("_n_history")).otherwise(F.col("_n_all") - F.col("_n_history"))
    df = df.withColumn("half_size", half.cast("int"))
    slot = F.when(
        F.col("is_history"), F.col("half_size") - F.col("session_position") + 1
    ).otherwise(F.col("session_position") - (F.col("session_length") - F.col("half_size")))
    return df.withColumn("slot", slot.cast("int")).withColumn("has_history", F.col("_n_history") > 0).drop(
        "_n_history", "_n_all"
    )


def kept_slot(max_slot: int = S.HORIZON) -> F.Column:
    return F.col("slot").between(1, max_slot)


def highest_shard(plays: DataFrame) -> int:
    """The default holdout: the highest shard present (one small aggregate)."""
    value = plays.agg(F.max("shard")).first()[0]
    if value is None:
        raise ValueError("the play log is empty")
    return int(value)


def resolve_holdout(plays: DataFrame, holdout=None) -> list[int]:
    if holdout is None:
        return [highest_shard(plays)]
    if isinstance(holdout, int):
        return [holdout]
    return [int(h) for h in holdout]


def near_shards(plays: DataFrame, shards: list[int]) -> DataFrame:
    """All plays of the sessions that have a play in ``shards``, found before any play moves.

    Such sessions can be judged whole without moving the rest of the log. They are looked up by
    a hash, stored so that Spark knows how few they are and can send them to the plays. Plays
    of a session may lie in other shards too, so jobs still filter their results.
    """
    session = F.xxhash64("session_id")
    wanted = stored(plays.filter(F.col("shard").isin(shards)).select(session.alias("_session")).distinct())
    return plays.join(wanted, session == F.col("_session"), "left_semi")


def session_roles(clean: DataFrame, holdout_shards: list[int]) -> DataFrame:
    """One row per session: its shard, ``role`` (training/validation) and play count."""
    per_session = clean.groupBy("session_id").agg(
        F.max("shard").alias("shard"), F.count(F.lit(1)).cast("int").alias("n_plays")
    )
    role = F.when(F.col("shard").isin(holdout_shards), F.lit("validation")).otherwise(F.lit("training"))
    return per_session.select("session_id", "shard", role.alias("role"), "n_plays")


def sample_bag_shards(shards: DataFrame, bags: int, per_bag: int, seed: int, exclude: list[int]) -> DataFrame:
    """Choose, for every bag, ``per_bag`` distinct shards other than ``exclude``.

    Each candidate gets a hash of (seed, bag, shard) and a bag keeps its
    smallest hashes, so the choice depends only on those three numbers and
    reruns agree. Bags are independent and may overlap. ``shards`` holds one row
    per shard; the bag numbers come from a generator, not a join.
    """
    candidates = shards.filter(~F.col("shard").isin(exclude))
    exploded = candidates.withColumn("bag", F.explode(F.sequence(F.lit(1), F.lit(bags))))
    order = Window.partitionBy("bag").orderBy(F.xxhash64(F.lit(seed), F.col("bag"), F.col("shard")), "shard")
    return exploded.withColumn("_pick", F.row_number().over(order)).filter(F.col("_pick") <= per_bag).drop("_pick")


def sessions_of_shards(targets: DataFrame, shards: list[int]) -> DataFrame:
    """Ids of the sessions that count in ``shards``: a session with targets in
    several shards counts in the highest."""
    per_session = targets.groupBy("session_id").agg(F.max("shard").alias("shard"))
    return per_session.filter(F.col("shard").isin(shards)).select("session_id")
