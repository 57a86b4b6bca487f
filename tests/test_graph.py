"""Connected groups against plain label spreading."""

import random

import pyarrow as pa
import pytest

from blotter.operators import graph


def plain_roots(links):
    near = {}
    for a, b in links:
        if a is not None and b is not None:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    roots = {}
    for start in sorted(near):
        open_ids = [start] if start not in roots else []
        while open_ids:
            x = open_ids.pop()
            if x not in roots:
                roots[x] = start
                open_ids += near[x]
    return roots


def links_with_hub_chain_and_odd_rows():
    rng = random.Random(4)
    hub = [(500, i) for i in range(501, 900)]
    chain = [(i, i + 1) for i in range(1_000, 1_090)]
    loose = [(rng.randint(2_000, 2_300), rng.randint(2_000, 2_300)) for _ in range(120)]
    return hub + chain + loose + loose[:9] + [(7, 7), (1_050, 1_050), (None, 3), (3, None)]


@pytest.mark.parametrize("hub_share", [0.001, 0.2, 2.0])
def test_components_match_plain_search(spark, monkeypatch, hub_share):
    monkeypatch.setattr(graph, "HUB_SHARE", hub_share)
    links = links_with_hub_chain_and_odd_rows()
    found = graph.connected_components(spark.createDataFrame(links, "a long, b long").repartition(5)).collect()
    assert len(found) == len({r["id"] for r in found})
    assert {r["id"]: r["root"] for r in found} == plain_roots(links)


def test_text_ids_and_no_links(spark):
    found = graph.connected_components(spark.createDataFrame([("b", "10"), ("9", "b")], "a string, b string")).collect()
    assert {tuple(r) for r in found} == {("b", "10"), ("10", "10"), ("9", "10")}
    assert graph.connected_components(spark.createDataFrame([], "a string, b string")).collect() == []


def test_only_groups_that_meet_go_through_the_rounds(spark, monkeypatch):
    rng, moved, rounds = random.Random(4), [], graph.connected_components
    # Made-up links inside 30 places, and two that lead from one place to the next.
    links = [(f"{p:02}-{rng.randint(0, 40)}", f"{p:02}-{rng.randint(0, 40)}", p) for p in range(30) for _ in range(60)]
    links += [("03-1", "04-1", 3), ("04-1", "05-1", 4), ("03-1", "03-2", 3), ("04-1", "04-2", 4), ("05-1", "05-2", 5)]
    monkeypatch.setattr(graph, "connected_components", lambda df: moved.append(df.count()) or rounds(df))
    table = spark.createDataFrame(links, "a string, b string, place int").repartition(6)
    found = graph.components_by_place(table, "place").collect()
    expected = plain_roots([link[:2] for link in links])
    assert len(found) == len(expected) and dict(map(tuple, found)) == expected
    assert moved and moved[0] <= 4


def test_links_followed_in_parts_keep_their_groups(monkeypatch):
    rng = random.Random(5)
    links = [(rng.randint(0, 200), rng.randint(0, 200)) for _ in range(150)]
    batches = [pa.RecordBatch.from_pydict({"a": [a for a, _ in part], "b": [b for _, b in part]}) for part in (links[i : i + 20] for i in range(0, 150, 20))]
    monkeypatch.setattr(graph, "IDS_AT_ONCE", 30)
    parts = list(graph.task_roots(iter(batches)))
    found = [tuple(r.values()) for part in parts for r in part.to_pylist()]
    assert len(parts) > 2 and plain_roots(found) == plain_roots(links)
