"""Declared schemas of the activity log, the feature table and form posts."""

from pyspark.sql import types as T

# The 18 columns of the activity log, in stored (alphabetical) order.
LOG_SCHEMA = T.StructType(
    [
        T.StructField("artist", T.StringType()),
        T.StructField("auth", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("item_in_session", T.LongType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("length", T.DoubleType()),
        T.StructField("level", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("page", T.StringType()),
        T.StructField("registration_ms", T.LongType()),
        T.StructField("session_id", T.LongType()),
        T.StructField("song", T.StringType()),
        T.StructField("status", T.LongType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("user_agent", T.StringType()),
        T.StructField("user_id", T.StringType()),
    ]
)
LOG_COLUMNS = [f.name for f in LOG_SCHEMA.fields]

# Field names of the raw JSON log, mapped to the snake-case names above.
RAW_LOG_FIELDS = {
    "artist": "artist",
    "auth": "auth",
    "firstName": "first_name",
    "gender": "gender",
    "itemInSession": "item_in_session",
    "lastName": "last_name",
    "length": "length",
    "level": "level",
    "location": "location",
    "method": "method",
    "page": "page",
    "registration": "registration_ms",
    "sessionId": "session_id",
    "song": "song",
    "status": "status",
    "ts": "ts_ms",
    "userAgent": "user_agent",
    "userId": "user_id",
}

# Page values the client can send.
PLAY_PAGE = "NextSong"
CANCEL_PAGE = "Cancellation Confirmation"
KNOWN_PAGES = [
    "NextSong", "Thumbs Up", "Thumbs Down", "Add to Playlist", "Add Friend",
    "Roll Advert", "Home", "Logout", "Settings", "Save Settings", "Help",
    "About", "Upgrade", "Downgrade", "Submit Upgrade", "Submit Downgrade",
    "Error", "Cancel", "Cancellation Confirmation", "Login", "Register",
    "Submit Registration",
]

# The nine action pages counted per user, with the feature column of each.
ACTION_PAGES = {
    "n_thumbs_up": "Thumbs Up",
    "n_thumbs_down": "Thumbs Down",
    "n_adverts": "Roll Advert",
    "n_friend_adds": "Add Friend",
    "n_playlist_adds": "Add to Playlist",
    "n_upgrades": "Submit Upgrade",
    "n_downgrades": "Submit Downgrade",
    "n_errors": "Error",
    "n_logouts": "Logout",
}

# Totals that get a per-day rate, and the rate column of each.
RATE_COLUMNS = {
    "n_sessions": "sessions_per_day",
    "n_events": "events_per_day",
    "n_thumbs_up": "thumbs_up_per_day",
    "n_thumbs_down": "thumbs_down_per_day",
    "n_adverts": "adverts_per_day",
    "n_friend_adds": "friend_adds_per_day",
    "n_playlist_adds": "playlist_adds_per_day",
    "n_errors": "errors_per_day",
    "n_logouts": "logouts_per_day",
    "n_top_artist": "top_artist_per_day",
    "n_top_song": "top_song_per_day",
}

# The 34-column user feature table, in stored order.
FEATURE_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("churn", T.IntegerType()),
        T.StructField("os", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("n_sessions", T.LongType()),
        T.StructField("n_events", T.LongType()),
        T.StructField("tenure_hours", T.DoubleType()),
        T.StructField("n_top_artist", T.LongType()),
        T.StructField("n_top_song", T.LongType()),
    ]
    + [T.StructField(name, T.LongType()) for name in ACTION_PAGES]
    + [
        T.StructField("last_level", T.StringType()),
        T.StructField("session_hours", T.DoubleType()),
        T.StructField("session_days", T.DoubleType()),
        T.StructField("tenure_days", T.DoubleType()),
    ]
    + [T.StructField(name, T.DoubleType()) for name in RATE_COLUMNS.values()]
)
FEATURE_COLUMNS = [f.name for f in FEATURE_SCHEMA.fields]

# Model inputs: three categories, then twelve numbers, in vector order.
CATEGORY_INPUTS = ["gender", "last_level", "state"]
NUMERIC_INPUTS = ["tenure_days"] + [
    RATE_COLUMNS[c]
    for c in [
        "n_sessions", "n_events", "n_thumbs_up", "n_thumbs_down", "n_adverts",
        "n_friend_adds", "n_playlist_adds", "n_errors", "n_logouts",
        "n_top_artist", "n_top_song",
    ]
]
MODEL_INPUTS = CATEGORY_INPUTS + NUMERIC_INPUTS
