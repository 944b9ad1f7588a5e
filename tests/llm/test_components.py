"""Connected components against a plain search, in one go and continued."""

from __future__ import annotations

import random

from threadlens.llm.components import connected_components


def _expected(links: list[tuple[int, int]]) -> dict[int, int]:
    component = {node: node for link in links for node in link}
    changed = True
    while changed:
        changed = False
        for x, y in links:
            low = min(component[x], component[y])
            changed |= component[x] != low or component[y] != low
            component[x] = component[y] = low
    return component


def test_components_in_one_go_and_continued(spark):
    draw = random.Random(8)
    chain = [(i + 1, i) for i in range(1000, 1040)]
    star = [(2000, i) for i in range(2001, 2040)]
    scattered = [(draw.randrange(300), draw.randrange(300)) for _ in range(150)]
    links = [link for link in chain + star + scattered if link[0] != link[1]]
    links += links[:5]
    draw.shuffle(links)
    table = lambda rows: spark.createDataFrame(rows, "x long, y long")
    found = lambda groups: sorted(map(tuple, groups.select("node", "component").collect()))
    expected = sorted(_expected(links).items())
    assert found(connected_components(table(links))) == expected
    part = connected_components(table(links[:120]))
    assert found(connected_components(table(links[120:] + [(7, 7)]), part)) == expected
    assert found(connected_components(table([]), part)) == found(part)
    assert found(connected_components(table([]))) == []
