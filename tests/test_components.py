"""Connected components on made-up links."""

import pytest

from souk.operators import components
from souk.operators.components import connected


@pytest.mark.parametrize("task_links", [1_000_000, 20])
def test_components_of_long_paths_and_stars(spark, monkeypatch, task_links):
    monkeypatch.setattr(components, "TASK_LINKS", task_links)
    links = [(i, i + 1) for i in range(100, 140)] + [(9, i) for i in range(10, 60)] + [(7, 7), (3, 2), (2, 3), (None, 2)]
    found = {row.id: row.component for row in connected(
        spark.createDataFrame(links, "a long, b long").repartition(6)).collect() if row.id is not None}
    assert found == {**{i: 100 for i in range(100, 141)}, **{i: 9 for i in range(9, 60)}, 7: 7, 2: 2, 3: 2}
    assert connected(spark.createDataFrame([], "a long, b long")).count() == 0
