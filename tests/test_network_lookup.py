"""The network lookup by broadcast and by shuffle, against a plain search; networks and addresses are made up."""

from __future__ import annotations

import ipaddress
import random

import pytest

from logwarden.operators import enrich


@pytest.mark.parametrize("most_rows", [enrich.BROADCAST_MAX_ROWS, 0])
def test_lookup_in_nested_networks(spark, monkeypatch, most_rows):
    monkeypatch.setattr(enrich, "BROADCAST_MAX_ROWS", most_rows)
    rng = random.Random(5)
    networks = {}
    for n in range(300):
        length = rng.choice([9, 14, 16, 18, 24, 30, 32])
        address = (rng.choice([10, 11, 200]) << 24) + rng.randrange(1 << 20)
        networks.setdefault(ipaddress.ip_network((address >> (32 - length) << (32 - length), length)), n)
    rows = [(str(network), n, f"org {n}") for network, n in networks.items()]
    schema = "network string, autonomous_system_number int, autonomous_system_organization string"
    addresses = [str(ipaddress.ip_address((rng.choice([9, 10, 11, 200]) << 24) + rng.randrange(1 << 21))) for _ in range(2000)]
    addresses += [str(end) for network in networks for end in (network[0], network[-1])] + ["255.255.255.255", "0.0.0.0", "none"]

    def nearest(text: str) -> int | None:
        if text == "none":
            return None
        address = ipaddress.ip_address(text)
        below = [network for network in networks if network[0] <= address]
        # Of blocks with one start the narrowest counts.
        best = max(below, key=lambda network: (network[0], network.prefixlen), default=None)
        return networks[best] if best is not None and address in best else None

    requests = spark.createDataFrame([(a,) for a in addresses], "ip string")
    if most_rows == 0:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = enrich.enrich_requests(requests, enrich.asn_block_bounds(spark.createDataFrame(rows, schema))).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sorted((r.ip, -1 if r.asn is None else r.asn) for r in found) == sorted((a, -1 if (n := nearest(a)) is None else n) for a in addresses)
