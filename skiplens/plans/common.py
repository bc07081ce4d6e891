"""Building blocks shared by the jobs: cleaned inputs and their SQL equivalents.

The ``*_SQL`` constants restate, in plain SQL over the raw tables, what the
DataFrame code computes; tests run them on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skiplens import schema as S
from skiplens.operators import cleaning, sessions
from skiplens.sources import tables


def clean_play_log(spark: SparkSession, data_dir: str, name: str = "play_log", shards: list[int] | None = None) -> DataFrame:
    """Clean plays, with ``shards`` only of the sessions near them (see :func:`sessions.near_shards`)."""
    raw = tables.read_play_log(spark, data_dir, name)
    if shards is not None:
        raw = sessions.near_shards(raw, shards)
    return cleaning.clean_plays(raw, cleaning.sort_tasks(raw))


def split_play_log(spark: SparkSession, data_dir: str, shards: list[int] | None = None) -> DataFrame:
    return sessions.split_halves(clean_play_log(spark, data_dir, shards=shards))


def clean_track_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_catalog(tables.read_track_catalog(spark, data_dir))


def vocabularies(spark: SparkSession, data_dir: str) -> dict[str, list[str]]:
    return cleaning.frozen_vocabularies(tables.read_vocab_entries(spark, data_dir))


def _clean_cat_sql(c: str) -> str:
    return f"nullif(lower(regexp_replace({c}, '^[ \\t]+|[ \\t]+$', '', 'g')), '') AS {c}"


_PLAY_SELECT = ",\n         ".join(
    _clean_cat_sql(c) if c in S.CATEGORY_COLUMNS else c for c in S.column_names(S.PLAY_COLUMNS)
)

# Clean plays: categories cleaned, exact repeats once, invalid sessions removed.
CLEAN_PLAYS_CTE = f"""
plays_cleaned AS (
  SELECT {_PLAY_SELECT}
  FROM play_log
), plays_distinct AS (
  SELECT DISTINCT * FROM plays_cleaned
), plays_keys AS (
  SELECT session_id, session_position, count(*) > 1 AS conflict,
         bool_or(session_position < 1 OR session_position > session_length OR session_length < 1) AS oor
  FROM plays_distinct GROUP BY session_id, session_position
), plays_bad AS (
  SELECT session_id FROM plays_keys GROUP BY session_id HAVING bool_or(conflict) OR bool_or(oor)
), clean AS (
  SELECT * FROM plays_distinct WHERE session_id NOT IN (SELECT session_id FROM plays_bad)
)"""

# Clean plays with halves: is_history, half_size, slot, has_history.
SPLIT_CTE = (
    CLEAN_PLAYS_CTE
    + """, split AS (
  SELECT *,
         CAST(CASE WHEN is_history THEN half_size - session_position + 1
                   ELSE session_position - (session_length - half_size) END AS INT) AS slot
  FROM (
    SELECT *,
           CAST(CASE WHEN is_history THEN n_hist ELSE n_all - n_hist END AS INT) AS half_size,
           n_hist > 0 AS has_history
    FROM (
      SELECT *, 2 * session_position <= session_length AS is_history,
             sum(CASE WHEN 2 * session_position <= session_length THEN 1 ELSE 0 END)
               OVER (PARTITION BY session_id) AS n_hist,
             count(*) OVER (PARTITION BY session_id) AS n_all
      FROM clean
    ) a
  ) b
)"""
)

_CATALOG_FEATURES = [c for c in S.column_names(S.CATALOG_COLUMNS) if c != "track_id"]
_CATALOG_FIX = {
    "release_year": "CASE WHEN release_year = 0 THEN NULL ELSE release_year END",
    "tempo": "CASE WHEN tempo = 0 THEN NULL ELSE tempo END",
    "time_signature": "CASE WHEN time_signature IN (0, 1) THEN NULL ELSE time_signature END",
    "key": "CASE WHEN key = -1 THEN NULL ELSE key END",
    "mode": "lower(regexp_replace(mode, '^[ \\t]+|[ \\t]+$', '', 'g'))",
}

# Merged catalogue: unknown codes to null, then the greatest value per column.
CLEAN_CATALOG_CTE = (
    "catalog_fixed AS (\n  SELECT track_id, "
    + ", ".join(f"{_CATALOG_FIX.get(c, c)} AS {c}" for c in _CATALOG_FEATURES)
    + "\n  FROM track_catalog\n), catalog AS (\n  SELECT track_id, "
    + ", ".join(f"max({c}) AS {c}" for c in _CATALOG_FEATURES)
    + "\n  FROM catalog_fixed GROUP BY track_id\n)"
)

# Frozen vocabularies: cleaned values, first line wins, ranks without gaps.
VOCABULARY_CTE = """
vocab AS (
  SELECT vocabulary, value,
         CAST(row_number() OVER (PARTITION BY vocabulary ORDER BY first_line, value) AS INT) AS rank
  FROM (
    SELECT vocabulary, value, min(line_no) AS first_line
    FROM (SELECT vocabulary, line_no,
                 nullif(lower(regexp_replace(value, '^[ \\t]+|[ \\t]+$', '', 'g')), '') AS value
          FROM vocab_entries) v
    WHERE value IS NOT NULL
    GROUP BY vocabulary, value
  ) f
)"""
