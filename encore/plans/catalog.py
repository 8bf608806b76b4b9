"""Catalog-side jobs: track choice, accounts and the file exports of ratings
and catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.config import dataset_root
from encore.functions.expressions import sha1_hex
from encore.operators import stats as S
from encore.operators import tracks as TR
from encore.operators import welcome as W
from encore.plans.prepare import MAX_BROADCAST_KEYS, catalog, prepared, training_ratings
from encore.sources import roundtrip
from encore.sources.publish import new_version, publish, read_current, version_path
from encore.sources.schemas import CATALOG, RATINGS
from encore.sources.tables import read_table


def resolve_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """One playable track per keyed artist: US top track, else the first
    track of the first album, else none."""
    artists = prepared(spark, data_dir).table(spark, "artists")
    return TR.resolve_track(artists, read_table(spark, data_dir, "top_tracks"),
                            read_table(spark, data_dir, "artist_albums"),
                            read_table(spark, data_dir, "album_tracks"))


def pseudonymize_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    accounts = read_table(spark, data_dir, "accounts")
    return accounts.select("account_id", sha1_hex(F.col("email")).alias("user_sha1"))


def link_accounts_to_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts with their dense listener id (or null) and play line count."""
    ready = prepared(spark, data_dir)
    users = ready.table(spark, "users").select("user_sha1", "user_id")
    lines = ready.table(spark, "scaled").groupBy("user_id").agg(F.count(F.lit(1)).alias("n_lines"))
    return (pseudonymize_accounts(spark, data_dir)
            .join(users, "user_sha1", "left")
            .join(lines, "user_id", "left")
            .select("account_id", "user_sha1", "user_id",
                    F.when(F.col("user_id").isNull(), F.lit(0).cast("long"))
                    .otherwise(F.coalesce("n_lines", F.lit(0).cast("long"))).alias("n_lines")))


def artist_popularity_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays, ratings and rank of every artist in each market.  A listener
    counts in the country of their latest account that names one."""
    ready = prepared(spark, data_dir)
    accounts = read_table(spark, data_dir, "accounts").where(F.col("country").isNotNull())
    latest = accounts.groupBy(sha1_hex(F.col("email")).alias("user_sha1")).agg(
        F.max_by("country", F.struct("signup_ts", "account_id")).alias("country"))
    users = ready.table(spark, "users")
    countries = users.join(latest, "user_sha1").select("user_id", "country")
    if users.count() <= MAX_BROADCAST_KEYS:
        countries = F.broadcast(countries)
    return S.popularity_by_country(ready.table(spark, "scaled").where(F.col("plays") >= 0), countries)


def welcome_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """A first playlist for every account without play history: what is popular
    in its market, with tracks that can be played there."""
    ready = prepared(spark, data_dir)
    new = pseudonymize_accounts(spark, data_dir).join(ready.table(spark, "users"), "user_sha1", "left_anti")
    accounts = read_table(spark, data_dir, "accounts").join(new, "account_id", "left_semi").select("account_id", "country")
    keys = ready.table(spark, "artists").where("artist_mbid is not null").select("artist_id", "artist_mbid")
    tracks = W.market_tracks(read_table(spark, data_dir, "top_tracks")).join(keys, "artist_mbid")
    by_country = artist_popularity_by_country(spark, data_dir).join(tracks, ["country", "artist_id"])
    overall = S.artist_popularity(ready.table(spark, "ratings")).join(
        resolve_track(spark, data_dir).where("track_id is not null"), "artist_id")
    columns = ["rank", "artist_id", "track_id"]
    lists = W.welcome_playlists(accounts, by_country.select("country", *columns), overall.select(*columns))
    return lists.join(ready.table(spark, "catalog"), "artist_id", "left").select(
        "account_id", "rank", "artist_id", "artist_name", "track_id")


def export_ratings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training ratings as a headerless CSV folder; read it back."""
    folder = version_path(dataset_root(spark, data_dir), "ratings_csv", new_version())
    roundtrip.write_csv(training_ratings(spark, data_dir), folder)
    return roundtrip.read_csv(spark, folder, RATINGS)


def export_catalog_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalog as headerless CSV with doubled quotes; read it back."""
    folder = version_path(dataset_root(spark, data_dir), "catalog_csv", new_version())
    roundtrip.write_csv(catalog(spark, data_dir), folder)
    return roundtrip.read_csv(spark, folder, CATALOG)


def load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the catalog as the serving table; return the current version."""
    root = dataset_root(spark, data_dir)
    publish(catalog(spark, data_dir), root, "serving_catalog")
    return read_current(spark, root, "serving_catalog")
