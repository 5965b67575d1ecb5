"""Declared schemas of the inputs, staged datasets and published results."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Earthquake catalog in file order: the record number, then 21 text columns.
CATALOG_COLUMNS = [
    "id_num", "time", "latitude", "longitude", "depth", "mag", "magType", "nst", "gap",
    "dmin", "rms", "net", "id", "updated", "place", "type", "horizontalError",
    "depthError", "magError", "status", "locationSource", "magSource",
]
CATALOG = _struct(("id_num", L), *[(c, S) for c in CATALOG_COLUMNS[1:]])

# Columns the seismic jobs carry after dropping the unused ones.
CATALOG_KEPT_COLUMNS = [
    "id_num", "time", "latitude", "longitude", "depth", "mag", "magType", "gap", "dmin",
    "id", "place", "type",
]

COUNTRIES = _struct(("country_code", S), ("country_name", S), ("country_area", I))

STATES = _struct(
    ("state_type", S), ("name", S), ("abbreviation", S), ("capital", S),
    ("population_2015", S), ("population_2019", S), ("area_sq_miles", S),
)

DEMOGRAPHICS = _struct(
    ("country_code", S), ("country_name", S), ("year", I), ("crude_birth_rate", D),
    ("crude_death_rate", D), ("net_migration", D), ("rate_natural_increase", D),
    ("growth_rate", D),
)

# Message-bus envelope, the record layout of a Kafka topic.
ENVELOPE = _struct(
    ("key", T.BinaryType()), ("value", T.BinaryType()), ("topic", S), ("partition", I),
    ("offset", L), ("timestamp", T.TimestampType()), ("timestampType", I),
)

# JSON payload of a bus message.
PAYLOAD = _struct(("text", S), ("user", S))

# Staged intermediate datasets.
NUM_QUAKES_AVG_MAG = _struct(("country_name", S), ("year", I), ("num_quakes", L), ("avg_mag", D))
NUM_QUAKES_HIGH_MAG = _struct(("country_name", S), ("year", I), ("num_quakes_high_mag", L))
BIRTH_DEATH_RATE = _struct(
    ("country_name", S), ("year", I), ("crude_birth_rate", D), ("crude_death_rate", D),
    ("rate_natural_increase", D),
)
MIGRATIONS = _struct(("country_name", S), ("year", I), ("net_migration", D))
ARRIVALS = _struct(("year", I), ("arrivals", D), ("country_name", S))
DEPARTURES = _struct(("year", I), ("departures", D), ("country_name", S))

SEISMIC_BY_COUNTRY = _struct(
    ("country_name", S), ("year", I), ("num_quakes", L), ("avg_mag", D),
    ("num_quakes_high_mag", L),
)

CURATED = _struct(
    ("country_name", S), ("num_quakes", L), ("avg_mag", D), ("num_quakes_high_mag", L),
    ("arrivals", D), ("departures", D), ("net_migration", D), ("crude_birth_rate", D),
    ("crude_death_rate", D), ("rate_natural_increase", D), ("occurrence_y", I),
)
CURATED_COLUMNS = [f.name for f in CURATED.fields]

STAGED = {
    "num_quakes_avg_mag": NUM_QUAKES_AVG_MAG,
    "num_quakes_high_mag": NUM_QUAKES_HIGH_MAG,
    "birth_death_rate": BIRTH_DEATH_RATE,
    "migrations": MIGRATIONS,
    "arrivals": ARRIVALS,
    "departures": DEPARTURES,
}

# A social status as the platform delivers it.
STATUS = T.StructType([
    T.StructField("status_id", L), T.StructField("created_at", T.TimestampType()),
    T.StructField("text", S), T.StructField("truncated", T.BooleanType()),
    T.StructField("extended_tweet", _struct(("full_text", S))),
    T.StructField("user", _struct(("id", L), ("screen_name", S), ("followers_count", L))),
    T.StructField("lang", S), T.StructField("hashtags", T.ArrayType(S)),
])

# A message published to a file topic: the envelope's key, value and time, plus
# the status it came from.
TOPIC_MESSAGE = _struct(
    ("key", T.BinaryType()), ("value", T.BinaryType()), ("topic", S),
    ("timestamp", T.TimestampType()), ("status_id", L), ("text", S), ("user", S),
)

WINDOW_COUNT = _struct(("window_start", T.TimestampType()), ("window_end", T.TimestampType()))
POST_ALERT = _struct(
    ("alert_start", T.TimestampType()), ("alert_end", T.TimestampType()), ("num_posts", L), ("peak_posts", L), ("country_name", S))
