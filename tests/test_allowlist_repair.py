"""Suggested accounts against SQL and against comparing all pairs. The ids built here are made up."""

import random

from tests.compare import assert_same
from tests.conftest import tables
from tidemark.plans.allowlist_repair import ALLOWLIST_REPAIR_SUGGESTIONS_SQL, allowlist_repair_suggestions, suggest_accounts


def distance(one, other):
    row = list(range(len(other) + 1))
    for place, mine in enumerate(one, start=1):
        above, row[0] = row[0], place
        for at, yours in enumerate(other, start=1):
            above, row[at] = row[at], min(above + (mine != yours), row[at] + 1, row[at - 1] + 1)
    return row[-1]


def test_suggestions_equal_the_sql(spark):
    for folder in ("sf0.01", "odd"):
        assert_same(allowlist_repair_suggestions(spark, tables(folder)), ALLOWLIST_REPAIR_SUGGESTIONS_SQL, tables(folder))


def test_suggestions_equal_comparing_all_pairs(spark):
    draw = random.Random(6)
    accounts = {"".join(draw.choices("aBé", k=draw.randint(0, 9))): draw.randint(1, 3) for _ in range(60)}
    ids = {"".join(draw.choices("ab é", k=draw.randint(0, 10))) for _ in range(80)} | {"longer than every account"}
    log = spark.createDataFrame([(name,) for name, n in accounts.items() for _ in range(n)], "account_sid string")
    found = suggest_accounts(spark.createDataFrame([(one,) for one in [*ids, *ids]], "id string"), log).collect()

    def plain(text):
        return text.strip(" ").replace("B", "b")

    expected = {}
    for one in ids - accounts.keys():
        near = [(distance(plain(one), plain(name)), -n, name.encode(), name) for name, n in accounts.items()]
        best = min(near)
        expected[one] = (best[3], best[0], -best[1], best[3] in ids) if best[0] <= 2 else (None,) * 4
    assert len(found) == len(expected) and {row["id"]: tuple(row)[1:] for row in found} == expected
