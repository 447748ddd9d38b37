"""Inventory of stored PEM certificates.

Spark extracts the first ``CERTIFICATE`` block, decodes its base64 to DER and
computes the SHA-1 fingerprint. A small DER reader in Python workers then
takes the subject, issuer and validity from the certificate structure
(signatures are not checked). No X.509 library is needed.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# Short names of the X.500 attribute types, by object identifier, as
# certificate tools print them.
ATTRIBUTE_NAMES = {
    "2.5.4.3": "CN", "2.5.4.4": "SN", "2.5.4.5": "serialNumber", "2.5.4.6": "C", "2.5.4.7": "L",
    "2.5.4.8": "ST", "2.5.4.9": "street", "2.5.4.10": "O", "2.5.4.11": "OU", "2.5.4.12": "title",
    "2.5.4.17": "postalCode", "2.5.4.42": "GN", "2.5.4.43": "initials", "2.5.4.44": "generationQualifier",
    "2.5.4.46": "dnQualifier", "2.5.4.65": "pseudonym", "1.2.840.113549.1.9.1": "emailAddress",
    "0.9.2342.19200300.100.1.25": "DC", "0.9.2342.19200300.100.1.1": "UID",
}

PEM_BLOCK = r"(?s)-----BEGIN CERTIFICATE-----(.*?)-----END CERTIFICATE-----"


class DerError(ValueError):
    pass


def _read(buf: bytes, pos: int) -> tuple[int, int, int]:
    """``(tag, start of content, end of content)`` of the element at ``pos``."""
    if pos + 2 > len(buf):
        raise DerError("truncated element")
    tag = buf[pos]
    if tag & 0x1F == 0x1F:
        raise DerError("multi-byte tags are not used in certificates")
    length = buf[pos + 1]
    pos += 2
    if length & 0x80:
        n = length & 0x7F
        if n == 0 or n > 4 or pos + n > len(buf):
            raise DerError("bad length")
        length = int.from_bytes(buf[pos:pos + n], "big")
        pos += n
    end = pos + length
    if end > len(buf):
        raise DerError("element runs past its container")
    return tag, pos, end


def _children(buf: bytes, start: int, end: int) -> list[tuple[int, int, int]]:
    out, pos = [], start
    while pos < end:
        tag, s, e = _read(buf, pos)
        if e > end:
            raise DerError("child runs past its parent")
        out.append((tag, s, e))
        pos = e
    return out


def _oid(raw: bytes) -> str:
    if not raw:
        raise DerError("empty object identifier")
    first = raw[0]
    parts = [min(first // 40, 2), first - 40 * min(first // 40, 2)]
    value = 0
    for b in raw[1:]:
        value = (value << 7) | (b & 0x7F)
        if not b & 0x80:
            parts.append(value)
            value = 0
    return ".".join(map(str, parts))


def _text(tag: int, raw: bytes) -> str:
    if tag == 0x1E:  # BMPString
        return raw.decode("utf-16-be")
    if tag == 0x1C:  # UniversalString
        return raw.decode("utf-32-be")
    if tag in (0x0C, 0x13, 0x16, 0x14, 0x1A, 0x12):
        return raw.decode("utf-8" if tag == 0x0C else "latin-1")
    return raw.hex()


def _name(buf: bytes, start: int, end: int) -> str:
    parts = []
    for set_tag, s, e in _children(buf, start, end):
        if set_tag != 0x31:
            raise DerError("name part is not a SET")
        for seq_tag, s2, e2 in _children(buf, s, e):
            if seq_tag != 0x30:
                raise DerError("attribute is not a SEQUENCE")
            (oid_tag, os_, oe), (vtag, vs, ve) = _children(buf, s2, e2)[:2]
            if oid_tag != 0x06:
                raise DerError("attribute type is not an OID")
            oid = _oid(buf[os_:oe])
            parts.append(f"{ATTRIBUTE_NAMES.get(oid, oid)}={_text(vtag, buf[vs:ve])}")
    return "\n".join(parts)


def _time(tag: int, raw: bytes) -> dt.datetime:
    text = raw.decode("ascii")
    if tag == 0x17:  # UTCTime, two-digit year
        year = int(text[:2])
        text = f"{1900 + year if year >= 50 else 2000 + year}{text[2:]}"
    elif tag != 0x18:
        raise DerError("validity bound is not a time")
    if not text.endswith("Z"):
        raise DerError("validity bound is not in UTC")
    body = text[:-1]
    fmt = "%Y%m%d%H%M%S" if len(body) >= 14 else "%Y%m%d%H%M"
    return dt.datetime.strptime(body[:14] if len(body) >= 14 else body, fmt).replace(tzinfo=dt.timezone.utc)


def read_certificate(der: bytes) -> tuple[str, str, dt.datetime, dt.datetime]:
    """``(subject, issuer, valid_from, valid_to)`` of a DER certificate."""
    tag, s, e = _read(der, 0)
    if tag != 0x30 or e != len(der):
        raise DerError("not a single DER SEQUENCE")
    parts = _children(der, s, e)
    if len(parts) != 3 or parts[0][0] != 0x30:
        raise DerError("not a certificate")
    tbs = _children(der, parts[0][1], parts[0][2])
    if tbs and tbs[0][0] == 0xA0:
        tbs = tbs[1:]
    if len(tbs) < 6 or tbs[0][0] != 0x02:
        raise DerError("bad certificate body")
    _, (itag, i_s, i_e), (vtag, v_s, v_e), (stag, s_s, s_e) = tbs[1], tbs[2], tbs[3], tbs[4]
    if itag != 0x30 or vtag != 0x30 or stag != 0x30:
        raise DerError("bad issuer, validity or subject")
    bounds = _children(der, v_s, v_e)
    if len(bounds) != 2:
        raise DerError("bad validity")
    valid_from = _time(bounds[0][0], der[bounds[0][1]:bounds[0][2]])
    valid_to = _time(bounds[1][0], der[bounds[1][1]:bounds[1][2]])
    return _name(der, s_s, s_e), _name(der, i_s, i_e), valid_from, valid_to


FIELDS = T.StructType([
    T.StructField("subject", T.StringType()), T.StructField("issuer", T.StringType()),
    T.StructField("valid_from", T.TimestampType()), T.StructField("valid_to", T.TimestampType()),
])


@pandas_udf(FIELDS)
def certificate_fields(der: pd.Series) -> pd.DataFrame:
    rows = []
    for value in der:
        try:
            rows.append(read_certificate(bytes(value)) if value is not None else (None, None, None, None))
        except (DerError, ValueError, UnicodeDecodeError, IndexError):
            rows.append((None, None, None, None))
    out = pd.DataFrame(rows, columns=["subject", "issuer", "valid_from", "valid_to"])
    for c in ("valid_from", "valid_to"):
        out[c] = pd.Series(list(out[c]), dtype="datetime64[us, UTC]")  # reaches the year 9999
    return out


def first_pem_der(content: Column) -> Column:
    """DER bytes of the first PEM certificate block (LF or CRLF), or null."""
    body = F.regexp_extract(content.cast("string"), PEM_BLOCK, 1)
    b64 = F.regexp_replace(body, r"\s+", "")
    strict = b64.rlike(r"^[A-Za-z0-9+/]+={0,2}$") & (F.length(b64) % 4 == 0)
    return F.when(strict, F.try_to_binary(b64, F.lit("base64")))


def fingerprint(der: Column) -> Column:
    """SHA-1 of the DER bytes as upper-case hex pairs joined by ``:``."""
    return F.regexp_replace(F.upper(F.sha1(der)), r"(..)(?!$)", "$1:")


def certificate_objects(objects: DataFrame, prefix: str = "pki/") -> DataFrame:
    key = F.col("key")
    return objects.where(key.startswith(prefix) & (key.endswith(".pem") | key.endswith(".crt")))


def certificate_inventory(objects: DataFrame) -> DataFrame:
    """One row per certificate object: status 200 with subject, issuer,
    validity and fingerprint, or 500 with nulls when it is unreadable."""
    der = objects.select("key", first_pem_der(F.col("content")).alias("der"))
    parsed = der.withColumn("f", F.when(F.col("der").isNotNull(), certificate_fields(F.col("der"))))
    ok = F.col("f.subject").isNotNull()
    return parsed.select(
        "key", F.when(ok, F.lit(200)).otherwise(F.lit(500)).alias("status"),
        F.when(ok, F.col("f.subject")).alias("subject"),
        F.when(ok, F.col("f.issuer")).alias("issuer"),
        F.when(ok, F.col("f.valid_from")).alias("valid_from"),
        F.when(ok, F.col("f.valid_to")).alias("valid_to"),
        F.when(ok, fingerprint(F.col("der"))).alias("fingerprint"))
