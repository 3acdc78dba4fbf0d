import random

from depthfeed.llm.components import connected_components


def test_paths_stars_and_loops(spark):
    rng = random.Random(2)
    path = [(i, i + 1) for i in range(100, 160)]
    star = [(500, i) for i in range(501, 560)]
    links = path + star + [(7, 7), (1, 2), (2, 1), (2, 3)]
    rng.shuffle(links)
    found = {r["item"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = {i: 100 for i in range(100, 161)} | {i: 500 for i in range(500, 560)} | {1: 1, 2: 1, 3: 1}
    assert found == expected
