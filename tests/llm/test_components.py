import random

from txrisk.llm import components
from txrisk.llm.components import connected_components


def test_components_match_plain_search_with_and_without_shuffles(spark, monkeypatch):
    rng = random.Random(3)
    links = [(rng.randint(-300, 300), rng.randint(-300, 300)) for _ in range(250)]
    links += [(1000 + i, 1001 + i) for i in range(40)] + [(5000, i) for i in range(5001, 5100)] + [(7, 7), (None, 3)]
    own = {x: x for link in links if None not in link and link[0] != link[1] for x in link}
    for a, b in links:
        if a in own and b in own:
            low, high = sorted((own[a], own[b]))
            own = {x: low if o == high else o for x, o in own.items()}
    table = spark.createDataFrame(links, "a long, b long")
    for limit in (200_000, 0):
        monkeypatch.setattr(components, "BROADCAST_ROWS", limit)
        got = connected_components(table).collect()
        assert len(got) == len(own) and {r["node"]: r["component"] for r in got} == own
    assert connected_components(table.where("false")).count() == 0
