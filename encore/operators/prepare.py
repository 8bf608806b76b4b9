"""Preparation of the raw play log into training ratings and a catalog.

Steps, each a DataFrame transform:

1. ``split_valid_plays``  - accepted lines and quarantined lines with reasons.
2. ``user_dictionary`` / ``artist_dictionary`` - dense ids in first-seen
   order (lines without an artist key share one id).
3. ``encode_plays``       - both string keys replaced by their ids.
4. ``scale_plays``        - play counts scaled against a per-listener
   baseline: the head of the listener's last contiguous run, or the maximum.
5. ``ratings_from_scaled`` and ``artist_catalog`` - the two training inputs.

File order is ascending ``line_no``; no step relies on row order of a
DataFrame, so results do not change with partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.config import checkpointed
from encore.functions.expressions import HEX40, scaled_rating
from encore.operators.numbering import DEFAULT_BUCKET_WIDTH, sequence_numbers

PLAY_COLUMNS = ["line_no", "user_sha1", "artist_mbid", "artist_name", "plays"]


def reject_reason() -> F.Column:
    """First failing check of a play line, or null for a valid line."""
    return (F.when(~F.coalesce(F.col("user_sha1").rlike(HEX40), F.lit(False)), F.lit("bad_user"))
            .when(F.col("plays").isNull(), F.lit("missing_plays"))
            .when(F.col("plays") < 0, F.lit("negative_plays")))


def split_valid_plays(plays: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted lines, rejected lines with ``reason``)."""
    tagged = plays.select(*PLAY_COLUMNS, reject_reason().alias("reason"))
    accepted = tagged.where(F.col("reason").isNull()).select(*PLAY_COLUMNS)
    rejected = tagged.where(F.col("reason").isNotNull())
    return accepted, rejected


def artist_key() -> F.Column:
    """Artist key of a line: the mbid, with null and empty as one blank key."""
    return F.when(F.col("artist_mbid") != "", F.col("artist_mbid"))


def _first_seen_ids(first_seen: DataFrame, id_col: str, bucket_width: int) -> DataFrame:
    return (sequence_numbers(first_seen, "first_line_no", id_col, bucket_width=bucket_width)
            .withColumn(id_col, F.col(id_col).cast("int")))


def user_dictionary(plays: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """One row per listener key: ``user_sha1, user_id, first_line_no``."""
    first_seen = plays.groupBy("user_sha1").agg(F.min("line_no").alias("first_line_no"))
    return _first_seen_ids(first_seen, "user_id", bucket_width).select(
        "user_sha1", "user_id", "first_line_no")


def artist_dictionary(plays: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """One row per artist key: ``artist_mbid, artist_id, first_line_no``;
    the blank key is reported with a null ``artist_mbid``."""
    first_seen = (plays.groupBy(artist_key().alias("artist_mbid"))
                  .agg(F.min("line_no").alias("first_line_no")))
    return _first_seen_ids(first_seen, "artist_id", bucket_width).select(
        "artist_mbid", "artist_id", "first_line_no")


def encode_plays(plays: DataFrame, users: DataFrame, artists: DataFrame,
                 broadcast_users: bool = False, broadcast_artists: bool = False,
                 user_columns: Sequence[str] = ()) -> DataFrame:
    """Every play line with ``user_id`` and ``artist_id`` instead of its keys,
    and with ``user_columns`` of ``users``.

    Set a ``broadcast_*`` flag only after checking that dictionary's size:
    a broadcast dictionary spares a shuffle of the whole log.
    """
    keyed = plays.withColumn("_akey", artist_key())
    u = users.select("user_sha1", "user_id", *user_columns)
    a = artists.select(F.col("artist_mbid").alias("_akey2"), "artist_id")
    u = F.broadcast(u) if broadcast_users else u
    a = F.broadcast(a) if broadcast_artists else a
    return (keyed.join(u, "user_sha1")
            .join(a, keyed["_akey"].eqNullSafe(a["_akey2"]))
            .select("line_no", "user_id", "artist_id", "artist_name", "plays", *user_columns))


def run_heads(lines: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH, user: str = "user_id") -> DataFrame:
    """Lines that start a run: their ``user`` differs from the previous line's.

    Each fixed-width bucket of ``line_no`` is reduced to its own runs in one pass
    over the lines.  The runs, far fewer than the lines, then merge: a bucket's
    first run goes on with the last run of the nearest earlier bucket if both
    have the same user.
    """
    inside = Window.partitionBy("_bucket").orderBy("line_no")
    runs = (lines.select("line_no", user, "plays", F.expr(f"line_no div {int(bucket_width)}").alias("_bucket"))
            .withColumn("_previous", F.lag(user).over(inside))
            .where(F.col("_previous").isNull() | (F.col("_previous") != F.col(user))))
    runs = checkpointed(runs.select("line_no", user, "plays", "_bucket"))
    edges = runs.groupBy("_bucket").agg(F.min("line_no").alias("line_no"), F.min_by(user, "line_no").alias("_first"),
                                        F.max_by(user, "line_no").alias("_last"))
    before = F.lag("_last").over(Window.orderBy("_bucket"))   # one row per bucket
    continued = edges.withColumn("_before", before).where(F.col("_before") == F.col("_first"))
    return runs.join(continued.select("line_no"), "line_no", "left_anti").select("line_no", user, "plays")


def run_head_baselines(lines: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH, user: str = "user_id") -> DataFrame:
    """``user, baseline``: plays on the first line of the user's last run."""
    return run_heads(lines, bucket_width, user).groupBy(user).agg(F.max_by("plays", "line_no").alias("baseline"))


def max_baselines(lines: DataFrame, user: str = "user_id") -> DataFrame:
    """``user, baseline``: the user's largest non-null play count."""
    return lines.groupBy(user).agg(F.max("plays").alias("baseline"))


def scale_plays(encoded: DataFrame, baseline: str = "run_head",
                bucket_width: int = DEFAULT_BUCKET_WIDTH,
                broadcast_baselines: bool = False) -> DataFrame:
    """Encoded lines with ``rating = rint(1000 * plays / baseline) / 100``.

    The baselines hold one row per listener; set ``broadcast_baselines``
    only after checking the listener count, to spare a shuffle of the log.
    """
    if baseline == "run_head":
        baselines = run_head_baselines(encoded, bucket_width)
    elif baseline == "max":
        baselines = max_baselines(encoded)
    else:
        raise ValueError(f"unknown baseline {baseline!r}")
    if broadcast_baselines:
        baselines = F.broadcast(baselines)
    return (encoded.join(baselines, "user_id", "left")
            .select("line_no", "user_id", "artist_id", "artist_name", "plays",
                    scaled_rating(F.col("plays"), F.col("baseline")).alias("rating")))


def encode_and_scale(plays: DataFrame, users: DataFrame, artists: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH,
                     broadcast_users: bool = False, broadcast_artists: bool = False,
                     baseline: str = "run_head") -> DataFrame:
    """``encode_plays`` and ``scale_plays`` in one step.

    Baselines are found by listener key before encoding, so the log is encoded
    once and a single join brings both a line's ``user_id`` and its baseline.
    """
    keyed = plays.where("user_sha1 is not null")
    if baseline == "run_head":
        baselines = run_head_baselines(keyed, bucket_width, "user_sha1")
    elif baseline == "max":
        baselines = max_baselines(keyed, "user_sha1")
    else:
        raise ValueError(f"unknown baseline {baseline!r}")
    encoded = encode_plays(plays, users.join(baselines, "user_sha1", "left"), artists, broadcast_users,
                           broadcast_artists, user_columns=["baseline"])
    return encoded.select("line_no", "user_id", "artist_id", "artist_name", "plays",
                          scaled_rating(F.col("plays"), F.col("baseline")).alias("rating"))


def ratings_from_scaled(scaled: DataFrame) -> DataFrame:
    """Training ratings: a bag of ``user_id, artist_id, rating`` for every
    line with a finite rating; repeated pairs stay repeated."""
    return scaled.where(F.col("rating").isNotNull() & ~F.isnan("rating")
                        & (F.abs("rating") != F.lit(float("inf")))).select(
        "user_id", "artist_id", "rating")


def artist_catalog(encoded: DataFrame) -> DataFrame:
    """One name per artist id: the name on the id's last line in file order,
    ignoring empty names.  Names are kept byte for byte."""
    return (encoded.where(F.col("artist_name") != "")
            .groupBy("artist_id")
            .agg(F.max_by("artist_name", "line_no").alias("artist_name")))


def catalog_name_conflicts(encoded: DataFrame, artists: DataFrame,
                           catalog: DataFrame) -> DataFrame:
    """Artist ids seen with at least two distinct names."""
    per_id = (encoded.groupBy("artist_id")
              .agg(F.count_distinct("artist_name").alias("n_names"),
                   F.count(F.lit(1)).alias("n_lines"))
              .where(F.col("n_names") >= 2))
    return (per_id.join(artists.select("artist_id", "artist_mbid"), "artist_id")
            .join(catalog.withColumnRenamed("artist_name", "chosen_name"), "artist_id", "left")
            .select("artist_id", "artist_mbid", "n_names", "n_lines", "chosen_name"))
