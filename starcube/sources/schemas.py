"""Explicit schemas of the raw inputs and of the cleaned tables.

Inputs are never inferred: type inference would turn the serial '007' into 7.
"""

from pyspark.sql import types as T

S, L, D, TS, DT = T.StringType(), T.LongType(), T.DoubleType(), T.TimestampType(), T.DateType()


def _schema(*pairs):
    return T.StructType([T.StructField(n, t, True) for n, t in pairs])


# One row per recorded data object, as delivered to the lake.
LAKE_RAW = _schema(
    ("filename", S), ("station", S), ("network", S), ("starttime", S), ("endtime", S),
    ("npts", L), ("delta", D), ("sampling_rate", D), ("calib", D), ("received_at", TS),
)

# The lake after timestamps were parsed to UTC.
LAKE = _schema(
    ("filename", S), ("station", S), ("network", S), ("start_ts", TS), ("end_ts", TS),
    ("npts", L), ("delta", D), ("sampling_rate", D), ("calib", D), ("received_at", TS),
)

# One row per station and equipment period, as exported by the registry.
REGISTRY_RAW = _schema(
    ("station", S), ("network", S), ("network_name", S), ("lat_raw", S), ("long_raw", S),
    ("alt_raw", S), ("place", S), ("state", S), ("sensor", S), ("sensor_type", S),
    ("sensor_serial", S), ("das", S), ("das_serial", S), ("from_raw", L), ("to_raw", L),
    ("active", S),
)

# Later registry exports: the registry columns plus the export time.
REGISTRY_UPDATES_RAW = T.StructType(REGISTRY_RAW.fields + [T.StructField("exported_at", TS, True)])

# The registry after coordinates and dates were parsed.
REGISTRY = _schema(
    ("station", S), ("network", S), ("network_name", S), ("latitude", D), ("longitude", D),
    ("altitude", D), ("place", S), ("state", S), ("sensor", S), ("sensor_type", S),
    ("sensor_serial", S), ("das", S), ("das_serial", S), ("valid_from", DT), ("valid_to", DT),
    ("active", S),
)

# Input of the table-to-RDF mapping: one observed feature per row.
WEATHER_FEATURES = _schema(
    ("name", S), ("weather_data", D), ("agency", S), ("lat", D), ("lon", D),
)

LAKE_COLUMNS = [f.name for f in LAKE.fields]
REGISTRY_COLUMNS = [f.name for f in REGISTRY.fields]

# Header names of the registry when it is exported as CSV, mapped to the raw
# column names above (station, network code and name, coordinates, place,
# state, sensor, type, serials, acquisition system, period start and end,
# active flag).
REGISTRY_CSV_HEADERS = {
    "Estação": "station", "Sigla da rede": "network", "Nome da Rede": "network_name",
    "Lat": "lat_raw", "Long": "long_raw", "Alt": "alt_raw", "Localidade": "place", "Estado": "state",
    "Sensor": "sensor", "Tipo BB SP": "sensor_type", "S/N Sensor": "sensor_serial", "DAS": "das",
    "S/N DAS": "das_serial", "Data Início Greg": "from_raw", "Data Fim Greg": "to_raw", "Ativa": "active",
}
