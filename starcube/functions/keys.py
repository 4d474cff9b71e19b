"""Content-hash surrogate keys.

A key is the 64-character hex SHA-256 of its fields joined by '|'.  Each field
is rendered the way Python's ``str`` renders it: null and NaN become empty
text, doubles use the shortest round-trip form, timestamps are UTC with a
'+00:00' offset and a fraction only when it is not zero.  When every field is
empty the key is null.  Equal natural values therefore give equal keys on the
dimension and on the fact side, and loading the fact needs no lookup.
"""

from __future__ import annotations

from typing import Callable, Union

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEPARATOR = "|"

Field = Union[str, tuple]


def sha256_hex(text: Column) -> Column:
    return F.sha2(text, 256)


def double_text(x: Column) -> Column:
    """Render a double as Python's ``str`` does for values in [1e-4, 1e16); NaN gives null.

    Spark and Python agree on the shortest round-trip digits; they differ
    only in when they switch to an exponent.  Between 1e-4 and 1e16 Python
    writes plain digits, so those values go through a decimal and lose their
    trailing zeros.  Values outside that range keep Spark's exponent form.
    """
    java = x.cast("string")
    absolute = F.abs(x)
    digits = F.rtrim(x.cast("decimal(38,20)").cast("string"), F.lit("0"))
    plain = F.when(digits.endswith("."), F.concat(digits, F.lit("0"))).otherwise(digits)
    return (
        F.when(x.isNull() | F.isnan(x), F.lit(None).cast("string"))
        .when(~java.contains("E"), java)
        .when((absolute >= F.lit(1e-4)) & (absolute < F.lit(1e16)), plain)
        .otherwise(java)
    )


def timestamp_text(ts: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss[.ffffff]+00:00' of a UTC instant."""
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    return F.concat(
        F.date_format(ts, "yyyy-MM-dd HH:mm:ss"),
        F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit("")),
        F.lit("+00:00"),
    )


def field_text(value: Column, dtype: T.DataType) -> Column:
    """Text of one key field; null stands for an empty slot."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return double_text(value.cast("double"))
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return timestamp_text(value)
    if isinstance(dtype, T.DateType):
        return F.date_format(value, "yyyy-MM-dd")
    if isinstance(dtype, T.BooleanType):
        return F.when(value, F.lit("True")).when(~value, F.lit("False"))
    return value.cast("string")


def digest(texts: list[Column], hasher: Callable[[Column], Column] = sha256_hex, sep: str = SEPARATOR) -> Column:
    """Hash the joined field texts; null when every field is empty."""
    if not texts:
        raise ValueError("a key needs at least one field")
    slots = [F.coalesce(t, F.lit("")) for t in texts]
    filled = F.greatest(*[F.length(s) for s in slots]) > 0 if len(slots) > 1 else F.length(slots[0]) > 0
    return F.when(filled, hasher(F.concat_ws(sep, *slots)))


def key(df: DataFrame, *fields: Field, hasher: Callable[[Column], Column] = sha256_hex, sep: str = SEPARATOR) -> Column:
    """Content key over named columns of ``df`` or ``(Column, DataType)`` pairs."""
    types = {f.name: f.dataType for f in df.schema.fields}
    texts = []
    for field in fields:
        if isinstance(field, str):
            texts.append(field_text(F.col(field), types[field]))
        else:
            column, dtype = field
            texts.append(field_text(column, dtype))
    return digest(texts, hasher=hasher, sep=sep)


def key_of_values(*pairs: tuple, hasher: Callable[[Column], Column] = sha256_hex, sep: str = SEPARATOR) -> Column:
    """Content key over ``(Column, DataType)`` pairs, without a DataFrame."""
    return digest([field_text(c, t) for c, t in pairs], hasher=hasher, sep=sep)


def with_keys(df: DataFrame, keys: dict, hasher: Callable[[Column], Column] = sha256_hex,
              sep: str = SEPARATOR) -> DataFrame:
    """Add several content keys, rendering each shared field's text once.

    ``keys`` maps a key column name to its list of field column names.
    Fields used by several keys are rendered in one projection, and the keys
    are hashed from those texts in the next, which keeps generated code small.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    fields = list(dict.fromkeys(f for names in keys.values() for f in names))
    texts = {f"_k_{i}": field_text(F.col(name), types[name]) for i, name in enumerate(fields)}
    slot = {name: f"_k_{i}" for i, name in enumerate(fields)}
    rendered = df.withColumns(texts)
    keyed = rendered.withColumns({
        key_name: digest([F.col(slot[f]) for f in names], hasher=hasher, sep=sep) for key_name, names in keys.items()
    })
    return keyed.drop(*texts.keys())
