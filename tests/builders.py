"""Builders for small test tables. All names, ids and malformed lines in the tests are synthetic."""

import random
from collections import Counter
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from decimal import Decimal

from castweave.operators.catalog import Catalog
from castweave.operators.graph import LinkGraph
from castweave.plans.snapshots import snapshot
from castweave.sources.tables import SCHEMAS

START_TIME = datetime(2025, 2, 3, tzinfo=UTC)

# Credits that produce no link because the title or person id is missing or unknown.
INVALID_CREDITS = [
    (None, "n0"),
    ("t0", None),
    ("\\N", "n0"),
    ("t0", ""),
    ("tUnknown", "n0"),
    ("t0", "nUnknown"),
]


def timestamp_at(hours):
    return START_TIME + timedelta(hours=hours)


def frame(spark, rows, schema):
    return snapshot(spark.createDataFrame(list(rows), schema).coalesce(2)).frame


def table(spark, name, records):
    """Build the named input table from dicts, filling omitted columns with null."""
    schema = SCHEMAS[name]
    return frame(
        spark,
        [tuple(record.get(column) for column in schema.names) for record in records],
        schema,
    )


def rows(df):
    """Collect the rows into a multiset of tuples, converting arrays to tuples."""
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row)
        for row in df.collect()
    )


def multiset(*expected):
    return Counter(expected)


def cast_links(**titles):
    """Build (title, person) links from casts such as `tA="n0 n1"`."""
    return [
        (title, person) for title, people in titles.items() for person in people.split()
    ]


def chain_links(people, prefix=""):
    """Build the links of a path graph with the given number of people."""
    return [
        (f"t{prefix}{i}", f"n{prefix}{i + offset}")
        for i in range(people - 1)
        for offset in (0, 1)
    ]


def random_links(seed, people=40, titles=30, largest_cast=4):
    """Generate a sparse graph with ties, disconnected components, one hub, and ids that do not sort numerically."""
    rng = random.Random(seed)
    links = {
        (f"t{title}", f"n{person}")
        for title in range(titles)
        for person in rng.sample(range(people), rng.randint(1, largest_cast))
    }
    return sorted(
        links
        | {(f"t{title}", "n0") for title in rng.sample(range(titles), titles // 6)}
    )


def make_links_df(spark, links):
    return frame(spark, links, "title_id string, person_id string")


def make_link_graph(spark, links):
    return LinkGraph(make_links_df(spark, links))


def start(spark, *ids):
    return frame(spark, [(vertex_id,) for vertex_id in ids], "id string")


def catalog(spark, links, names=None):
    """Build a catalog with each link credited twice, plus invalid credits. Names default to the uppercased ids."""
    names = {vertex: vertex.upper() for link in links for vertex in link} | (
        names or {}
    )
    credits = [
        {"title_id": title, "person_id": person}
        for title, person in [*links, *links, *INVALID_CREDITS]
    ]
    return Catalog(
        table(
            spark,
            "titles",
            [
                {"title_id": i, "primary_title": name}
                for i, name in names.items()
                if i[0] == "t"
            ],
        ),
        table(spark, "credits", credits),
        table(
            spark,
            "people",
            [
                {"person_id": i, "primary_name": name}
                for i, name in names.items()
                if i[0] == "n"
            ],
        ),
    )


def write_tables(folder, catalog, **extra_tables):
    """Write a catalog and any extra tables as Parquet, in the layout that the built-in queries read."""
    for name, df in (vars(catalog) | extra_tables).items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def make_synthetic_catalog(spark, seed):
    """Generate a catalog and ratings with a learnable signal and some malformed rows.

    People mostly work within their community, each community favours a genre, and cast talent raises ratings.
    """
    rng = random.Random(seed)
    titles = []
    links = []
    ratings = []
    communities = [
        [f"n{community * 30 + member}" for member in range(30)]
        for community in range(20)
    ]
    talent = {
        person: rng.gauss(0, 1.5) for community in communities for person in community
    }
    for i in range(1_000):
        title, community = f"t{i}", i % len(communities)
        cast = rng.sample(communities[community], 4) + rng.sample(
            sorted(talent), int(rng.random() < 0.1)
        )
        links += [(title, person) for person in cast]
        year = rng.choices([str(rng.randint(1995, 2024)), "19??", None], [18, 1, 1])[0]
        genres = rng.choices(
            [f"G{community % 7}", f"G{community % 7},G9", "G9", "\\N", None],
            [12, 3, 3, 1, 1],
        )[0]
        titles.append(
            {
                "title_id": title,
                "start_year": year,
                "genres": genres,
                "runtime_minutes": "n/a",
            }
        )
        rating = min(max(6 + sum(map(talent.get, cast)) / 3 + rng.gauss(0, 0.3), 1), 10)
        if rng.random() < 0.8:
            ratings.append(
                {
                    "title_id": title,
                    "average_rating": Decimal(f"{rating:.1f}"),
                    "num_votes": 5,
                }
            )
    return replace(catalog(spark, links), titles=table(spark, "titles", titles)), table(
        spark, "ratings", ratings
    )


def requests(spark, *queries, first_id=1):
    """Build the requests table from (source name, source title, target name, target title) tuples."""
    indexed_queries = enumerate(queries, start=first_id)
    return frame(
        spark,
        [(i, timestamp_at(i), *query) for i, query in indexed_queries],
        SCHEMAS["requests"],
    )


def adjacency_lines(spark, *texts):
    return table(
        spark,
        "adjacency_lines",
        [{"line_id": i, "line_text": text} for i, text in enumerate(texts)],
    )


def dump_lines(spark, *lines, first_id=1):
    """Build the `dump_lines` table from (file kind, line number, export hour, text) tuples."""
    records = [
        (
            line_id,
            kind,
            f"{kind}.tsv",
            line_no,
            timestamp_at(hour),
            timestamp_at(line_id),
            text,
        )
        for line_id, (kind, line_no, hour, text) in enumerate(lines, start=first_id)
    ]
    return frame(spark, records, SCHEMAS["dump_lines"])


def make_changes_df(spark, *changes):
    """Build credit changes from (id, hour, kind, title, person) tuples, with no logging delay."""
    records = [
        (i, timestamp_at(hour), timestamp_at(hour), kind, title, person, None)
        for i, hour, kind, title, person in changes
    ]
    return frame(spark, records, SCHEMAS["credit_changes"])
