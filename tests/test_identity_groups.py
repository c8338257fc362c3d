"""Identity groups against a brute-force union-find."""

from __future__ import annotations

from bazaarflow.operators.graph import connected_groups, customer_identity_groups
from bazaarflow.plans import jobs

from .conftest import data_dir

SCHEMA = "CustomerID string, Email string, PhoneNumber bigint"


def brute_force(rows):
    parent = {r[0]: r[0] for r in rows if r[0] is not None}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    seen = {}
    for cid, email, phone in rows:
        for attr in (("e", email.lower()) if email else None, ("p", phone) if phone is not None else None):
            if attr is None:
                continue
            if attr in seen:
                a, b = find(seen[attr]), find(cid)
                parent[max(a, b)] = min(a, b)
            else:
                seen[attr] = cid
    members = {}
    for cid in parent:
        members.setdefault(find(cid), set()).add(cid)
    return {cid: (min(members[find(cid)]), len(members[find(cid)])) for cid in parent}


def test_chains_are_followed_to_any_length(spark):
    # Made-up contact data for the test: a chain linked alternately by e-mail and phone.
    rows = [("c5", "x@a", 1), ("c4", "X@A", 2), ("c3", "y@a", 2), ("c2", "y@a", 3), ("c1", None, 3),
            ("c9", None, None), ("c8", "solo@a", None), ("c7", "z@a", 9), ("c6", "z@a", 9)]
    got = {r.CustomerID: (r.group_id, r.group_size)
           for r in customer_identity_groups(spark, spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == brute_force(rows)
    assert got["c5"] == ("c1", 5)


def test_long_chain_is_one_group(spark):
    # Made-up ids: neighbours in a chain of 500 share an attribute, the smallest id at the far end.
    rows = [(f"c{i:03d}", f"a{i + k}") for i in range(500) for k in (0, 1)]
    links = spark.createDataFrame(rows, "node string, attr string")
    got = connected_groups(spark, links.select("node"), links).collect()
    assert len(got) == 500
    assert {(r.group_id, r.group_size) for r in got} == {("c000", 500)}


def test_matches_brute_force_on_exports(spark):
    folder = data_dir("sf0.01")
    customers = jobs.silver.accepted_from_exports(spark, folder, ("customers",))["customers"]
    rows = [tuple(r) for r in customers.select("CustomerID", "Email", "PhoneNumber").collect()]
    got = {r.CustomerID: (r.group_id, r.group_size) for r in jobs.customer_identity_groups(spark, folder).collect()}
    assert got == brute_force(rows)
