"""Column expressions: classful IP categories, port ranges, protocol buckets, ratios.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from netsift.schemas import KEPT_PROTOCOLS

EPSILON = 1e-6

_DOTTED_IPV4 = r"^[0-9]{1,3}(\.[0-9]{1,3}){3}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_octet(ip: str | Column) -> Column:
    """Integer before the first dot of a dotted IPv4 address; null otherwise."""
    ip = _col(ip)
    return F.when(ip.rlike(_DOTTED_IPV4), F.substring_index(ip, ".", 1).try_cast("int"))


def ip_class(ip: str | Column) -> Column:
    """Classful category of an address; IPv6 and unparsable text are 'Unknown'."""
    o = first_octet(ip)
    return (
        F.when(o.between(0, 127), "Class A")
        .when(o.between(128, 191), "Class B")
        .when(o.between(192, 223), "Class C")
        .when(o.between(224, 239), "Class D (multicast)")
        .when(o.between(240, 255), "Class E (reserved)")
        .otherwise("Unknown")
    )


def port_class(port: str | Column) -> Column:
    """IANA range of a port number; negative, too large or null is 'Unknown'."""
    p = _col(port)
    return (
        F.when(p.between(0, 1023), "WellKnown")
        .when(p.between(1024, 49151), "Registered")
        .when(p.between(49152, 65535), "Dynamic")
        .otherwise("Unknown")
    )


def protocol_bucket(protocol: str | Column, keep=KEPT_PROTOCOLS) -> Column:
    """The protocol number if it is in ``keep``, else 0."""
    p = _col(protocol)
    return F.when(p.isin(list(keep)), p).otherwise(F.lit(0)).cast("int")


def protocol_anomaly(bucket: str | Column) -> Column:
    """1 when the bucket is neither TCP (6) nor UDP (17), else 0."""
    return F.when(_col(bucket).isin(0, 1, 89, 132), 1).otherwise(0).cast("int")


def ratio(num: str | Column, den: str | Column, eps: float = EPSILON) -> Column:
    """num / (den + eps); null when the denominator is exactly 0 or any input is null."""
    return F.try_divide(_col(num), _col(den) + F.lit(eps))


def flag(cond: Column) -> Column:
    """0/1 integer flag; a null condition counts as 0."""
    return F.when(cond, 1).otherwise(0).cast("int")


def normalized_name(name: str | Column) -> Column:
    """Application name trimmed and lower-cased; null stays null."""
    return F.lower(F.trim(_col(name)))


def without_nan(df: DataFrame) -> DataFrame:
    """NaN in any floating-point column becomes null."""
    return df.withColumns({c: F.when(~F.isnan(c), F.col(c)) for c, kind in df.dtypes if kind == "double"})
