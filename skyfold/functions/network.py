"""IPv4 addresses and CIDR ranges as column expressions."""

from __future__ import annotations

import ipaddress

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4_PATTERN = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}\z"


def ipv4_to_long(ip: Column) -> Column:
    """The address as a 32-bit number, or null unless ``ip`` is exactly a
    dotted IPv4 address (four decimal parts 0-255, no spaces)."""
    parts = F.split(ip, r"\.")
    value = F.lit(0).cast("long")
    for i in range(4):
        value = value * F.lit(256) + F.get(parts, i).cast("long")
    return F.when(ip.rlike(IPV4_PATTERN), value)


def in_cidr(ip_long: Column, cidr: str) -> Column:
    """``ip_long`` lies inside ``cidr``; a bare address counts as ``/32``."""
    net = ipaddress.ip_network(cidr if "/" in cidr else f"{cidr}/32", strict=False)
    if net.version != 4:
        raise ValueError(f"only IPv4 ranges are supported: {cidr}")
    shift = 32 - net.prefixlen
    return F.shiftright(ip_long, shift) == F.lit(int(net.network_address) >> shift)


def in_any_cidr(ip_long: Column, cidrs) -> Column:
    cond = F.lit(False)
    for cidr in cidrs:
        cond = cond | in_cidr(ip_long, cidr)
    return F.coalesce(cond, F.lit(False))
