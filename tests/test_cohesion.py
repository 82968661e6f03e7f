from castweave.operators.cohesion import cut_people
from tests.builders import multiset, make_link_graph, rows


def test_long_ids_are_materialised_only_for_numeric_id_assignment(spark, saved_steps):
    suffix = "x" * 1_000
    graph = make_link_graph(
        spark,
        [
            (f"t{i}{suffix}", f"{person}{suffix}")
            for i in range(3)
            for person in ("nHost", f"n{i}")
        ],
    )
    saved_steps.clear()
    assert rows(cut_people(graph)) == multiset((f"nHost{suffix}", 3, 2))
    assert sum(step.widest > len(suffix) for step in saved_steps) == 2
