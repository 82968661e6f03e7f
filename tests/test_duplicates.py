from castweave.learning.duplicates import link_duplicate_people
from castweave.operators.catalog import Catalog
from tests.builders import multiset, rows, table


def test_collaborators_not_shared_by_same_name_pairs_are_not_materialised(
    spark, saved_steps
):
    # Synthetic data: people form same-name pairs across different casts, and only one pair shares a collaborator.
    names = {f"n{i}": f"Name {i % 200}" for i in range(400)} | {"nFriend": "Friend"}
    links = [(f"t{i // 20}", f"n{i}") for i in range(400)]
    links += [("tA", "n0"), ("tA", "nFriend"), ("tB", "n200"), ("tB", "nFriend")]
    catalog = Catalog(
        table(spark, "titles", [{"title_id": title} for title in dict(links)]),
        table(
            spark,
            "credits",
            [{"title_id": title, "person_id": person} for title, person in links],
        ),
        table(
            spark,
            "people",
            [
                {"person_id": person, "primary_name": name}
                for person, name in names.items()
            ],
        ),
    )
    pairs_df = link_duplicate_people(catalog).select(
        "person_id", "namesake_id", "shared_collaborators"
    )
    assert rows(pairs_df) == multiset(("n0", "n200", 1))
    assert max(step.rows for step in saved_steps) <= len(links)
