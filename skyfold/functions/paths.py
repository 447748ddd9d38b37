"""Request paths to stored-object keys, and download headers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Content types by lower-cased file extension under the extension rule.
EXTENSION_TYPES = {
    "pem": "application/x-pem-file",
    "crt": "application/x-x509-ca-cert",
    "yaml": "application/yaml",
    "json": "application/json",
    "txt": "text/plain",
    "zip": "application/zip",
    "gz": "application/gzip",
    "png": "image/png",
    "pdf": "application/pdf",
}
DEFAULT_TYPE = "application/octet-stream"
CA_CERT_TYPE = "application/x-x509-ca-cert"
PEM_TYPE = "application/x-pem-file"
PROJECT_ROOT = "root-folder"


def plain_key(path: Column) -> Column:
    """Path with every leading ``/`` removed."""
    return F.regexp_replace(path, r"^/+", "")


def strip_prefix_key(path: Column) -> Column:
    """Plain key with one leading ``pki/`` removed."""
    return F.regexp_replace(plain_key(path), r"^pki/", "")


def url_decode_lenient(text: Column) -> Column:
    """URL-decode with ``+`` as space and ``%XX`` as a UTF-8 byte; a ``%`` not
    followed by two hex digits stays literal."""
    escaped = F.regexp_replace(text, r"%(?![0-9A-Fa-f]{2})", "%25")
    return F.try_url_decode(escaped)


def decoded_key(path: Column) -> Column:
    return url_decode_lenient(plain_key(path))


def project_key(path: Column, root: str | None = PROJECT_ROOT) -> Column:
    """``{root}/pki/{project}/{env}`` from a path whose non-empty segments
    start with ``pki`` and number at least 3 (extra segments ignored)."""
    segments = F.array_remove(F.split(path, "/"), "")
    key = F.concat_ws("/", F.lit("pki"), F.get(segments, 1), F.get(segments, 2))
    if root:
        key = F.concat(F.lit(f"{root}/"), key)
    return F.when((F.size(segments) >= 3) & (F.get(segments, 0) == "pki"), key)


def file_name(key: Column) -> Column:
    """Text after the last ``/``."""
    return F.substring_index(key, "/", -1)


def pem_rule_type(name: Column) -> Column:
    return F.when(name.endswith(".pem"), F.lit(PEM_TYPE)).otherwise(F.lit(CA_CERT_TYPE))


def extension_rule_type(name: Column) -> Column:
    ext = F.when(name.contains("."), F.lower(F.substring_index(name, ".", -1)))
    mapping = F.create_map(*[F.lit(x) for kv in EXTENSION_TYPES.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, ext), F.lit(DEFAULT_TYPE))


def disposition(name: Column, kind: str = "attachment") -> Column:
    return F.concat(F.lit(f'{kind}; filename="'), name, F.lit('"'))


def base64_one_line(content: Column) -> Column:
    """Standard base64 without the line breaks Spark inserts every 76 characters."""
    return F.regexp_replace(F.base64(content), r"\r?\n", "")
