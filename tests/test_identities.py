"""Customer identities against a comparison of all pairs. Names are made up for the test."""

from __future__ import annotations

import random
import re

from tillroll.operators.identities import customer_identities, similar_names
from tillroll.operators.links import linked_groups

SCHEMA = "customer_key long, birthday string, country string, name string"


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def people(rows: list[tuple]) -> dict[int, tuple[int, int]]:
    """Smallest key and number of keys of each customer's person."""
    plain = lambda n: None if n is None else re.sub(r"[ \t\n\x0b\f\r]+", " ", n.lower()).strip(" ")
    person = {r[0]: r[0] for r in rows}
    changed = True
    while changed:
        changed = False
        for a in rows:
            for b in rows:
                near = None not in (*a[1:], *b[1:]) and a[1:3] == b[1:3] and edits(plain(a[3]), plain(b[3])) <= 2
                if near and person[a[0]] < person[b[0]]:
                    person[b[0]], changed = person[a[0]], True
    return {k: (p, list(person.values()).count(p)) for k, p in person.items()}


def test_people_are_found_over_keys_typos_and_chains(spark):
    draw = random.Random(11)
    names = ["Ana Silva", "Ána Silva", "Bo", "B", "", " ", "Li  Wei", "li wei", "Maximilian Oberhuber", None]
    for _ in range(60):
        name = list(draw.choice(["Maria Lopez", "Jon Snowe", "Ida", "Ed"]))
        for _ in range(draw.randint(0, 4)):
            at = draw.randrange(len(name) + 1)
            name[at : at + draw.randint(0, 1)] = draw.choice(["", "x", "a"])
        names.append("".join(name))
    rows = [(draw.choice([i, i, -i]), draw.choice(["1980-01-01", "1980-01-01", "1990-05-05", None]), draw.choice(["A", "A", "A", None]), n) for i, n in enumerate(names * 2)]
    rows += [(3, "1980-01-01", "A", "Maria Lopez"), (3, "1990-05-05", "A", "Ida"), (10**15 + 1, None, None, None)]
    got = customer_identities(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["customer_key"]: (r["person_key"], r["keys"]) for r in got} == people(rows) and len(got) == len({r[0] for r in rows})


def test_only_names_that_share_a_piece_are_compared(spark):
    """Thousands with one birthday do not meet each other: the join's keys already tell most apart."""
    rows = spark.range(5000).selectExpr("'1970-01-01' AS birthday", "'A' AS country", "substring(sha2(CAST(id AS string), 256), 1, 24) AS name", "id AS first_key")
    assert similar_names(rows).count() == 0
    one_off = rows.limit(40).selectExpr("birthday", "country", "concat('x', substring(name, 1, 22)) AS name", "first_key + 10000 AS first_key")
    assert {(r["b"] - r["a"]) % 20000 for r in similar_names(rows.union(one_off)).collect()} <= {10000}


def test_a_long_chain_is_one_group(spark):
    links = spark.range(3000).selectExpr("id AS a", "id + 1 AS b").union(spark.createDataFrame([(9000, 9001), (9002, 9001), (5, 5)], "a long, b long"))
    assert {r["node"]: r["label"] for r in linked_groups(links).collect()} == {i: 0 for i in range(3001)} | {9000: 9000, 9001: 9000, 9002: 9000}
    assert linked_groups(links.limit(0)).count() == 0


def test_pieces_of_names_meet_by_hash_and_are_not_broadcast(spark):
    names = spark.range(50).selectExpr("'1970-01-01' AS birthday", "'A' AS country", "concat('name ', id) AS name", "id AS first_key")
    plan = similar_names(names)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [place#" in plan
