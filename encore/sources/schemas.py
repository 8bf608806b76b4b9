"""Declared schemas of the input tables and of the tables the jobs write.

Inputs are always read with these schemas, never inferred, so a changed
file fails loudly instead of silently changing types.
"""

from pyspark.sql import types as T

PLAY_LOG = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("user_sha1", T.StringType()),
    T.StructField("artist_mbid", T.StringType()),
    T.StructField("artist_name", T.StringType()),
    T.StructField("plays", T.LongType()),
])

ACCOUNTS = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("email", T.StringType()),
    T.StructField("signup_ts", T.TimestampNTZType()),
    T.StructField("country", T.StringType()),
])

LISTEN_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("user_sha1", T.StringType()),
    T.StructField("session_id", T.LongType()),
    T.StructField("artist_name", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("event_ts", T.TimestampNTZType()),
])

RATING_POSTS = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("user_sha1", T.StringType()),
    T.StructField("posted_ts", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

TOP_TRACKS = T.StructType([
    T.StructField("artist_mbid", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("track_id", T.StringType()),
    T.StructField("track_name", T.StringType()),
])

ARTIST_ALBUMS = T.StructType([
    T.StructField("artist_mbid", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("album_id", T.StringType()),
    T.StructField("album_title", T.StringType()),
])

ALBUM_TRACKS = T.StructType([
    T.StructField("album_id", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("track_id", T.StringType()),
    T.StructField("track_name", T.StringType()),
    T.StructField("duration_ms", T.IntegerType()),
])

TAG_LINES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("user_sha1", T.StringType()),
    T.StructField("artist_mbid", T.StringType()),
    T.StructField("text", T.StringType()),
])

INPUTS = {
    "play_log": PLAY_LOG,
    "accounts": ACCOUNTS,
    "listen_events": LISTEN_EVENTS,
    "rating_posts": RATING_POSTS,
    "top_tracks": TOP_TRACKS,
    "artist_albums": ARTIST_ALBUMS,
    "album_tracks": ALBUM_TRACKS,
    "tag_lines": TAG_LINES,
}

RATINGS = T.StructType([
    T.StructField("user_id", T.IntegerType()),
    T.StructField("artist_id", T.IntegerType()),
    T.StructField("rating", T.DoubleType()),
])

CATALOG = T.StructType([
    T.StructField("artist_id", T.IntegerType()),
    T.StructField("artist_name", T.StringType()),
])

FEEDBACK_LOG = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("user_id", T.IntegerType()),
    T.StructField("artist_id", T.IntegerType()),
    T.StructField("rating", T.DoubleType()),
])

FEEDBACK_LOG_LINE = T.StructType([
    T.StructField("artist_id", T.IntegerType()),
    T.StructField("rating", T.DoubleType()),
])
