"""Jobs that build a graph and save it. None of them overwrites existing output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from castweave.functions.adjacency import PERSON, TITLE
from castweave.operators import build
from castweave.operators.catalog import (
    Catalog,
    project_credits,
    project_people,
    project_titles,
)
from castweave.operators.chains import extract_neighbourhood
from castweave.operators.vertices import load_vertices, get_undirected_links
from castweave.plans.snapshots import snapshot
from castweave.sources.adjacency import (
    get_kind_folder,
    read_graph,
    read_lines,
    write_graph,
    write_vertices,
)
from castweave.sources.files import publish_table, publishing, ensure_paths_absent
from castweave.sources.tsv import (
    get_accepted_records,
    read_tsv,
    get_rejected_lines,
    scan_lines,
)


def build_title_lists(
    spark: SparkSession,
    titles_path: str,
    credits_path: str,
    graph_folder: str,
    *,
    header: bool = True,
    single_file: bool = False,
) -> DataFrame:
    """Build and save the adjacency list of each credited title from TSV files, and return the saved lines."""
    names = project_titles(read_tsv(spark, titles_path, "titles", header))
    return _build_adjacency_lists(
        TITLE,
        names,
        read_tsv(spark, credits_path, "credits", header),
        graph_folder,
        single_file,
    )


def build_person_lists(
    spark: SparkSession,
    people_path: str,
    credits_path: str,
    graph_folder: str,
    *,
    header: bool = True,
    single_file: bool = False,
) -> DataFrame:
    """Build and save the adjacency list of each credited person from TSV files, and return the saved lines."""
    names = project_people(read_tsv(spark, people_path, "people", header))
    return _build_adjacency_lists(
        PERSON,
        names,
        read_tsv(spark, credits_path, "credits", header),
        graph_folder,
        single_file,
    )


def _build_adjacency_lists(
    kind: str,
    names: DataFrame,
    credits: DataFrame,
    graph_folder: str,
    single_file: bool,
) -> DataFrame:
    spark = names.sparkSession
    kind_folder = get_kind_folder(graph_folder, kind)
    ensure_paths_absent(spark, kind_folder)
    # Materialise the pairs: they are read more than once and are much narrower than the raw text.
    credit_pairs = snapshot(project_credits(credits)).frame
    write_vertices(
        build.build_adjacency_lists(names, credit_pairs, kind),
        graph_folder,
        kind,
        single_file,
    )
    return read_lines(spark, kind_folder)


def build_graph(catalog: Catalog, graph_folder: str, single_file: bool = False) -> None:
    """Save the catalog's person and title adjacency lists. The folder appears only once both are complete."""
    write_graph(
        build.build_vertices(catalog.names, project_credits(catalog.credits)),
        graph_folder,
        single_file,
    )


def build_graph_from_files(
    spark: SparkSession,
    titles_path: str,
    credits_path: str,
    people_path: str,
    graph_folder: str,
    *,
    header: bool = True,
    single_file: bool = False,
) -> None:
    """Run `build_graph` on TSV files, parsing each file only once."""
    ensure_paths_absent(spark, graph_folder)
    credit_pairs = snapshot(
        project_credits(read_tsv(spark, credits_path, "credits", header))
    ).frame
    titles = read_tsv(spark, titles_path, "titles", header)
    people = read_tsv(spark, people_path, "people", header)
    build_graph(Catalog(titles, credit_pairs, people), graph_folder, single_file)


def build_graph_from_dump(
    dump_lines: DataFrame, graph_folder: str, quarantine_folder: str
) -> DataFrame:
    """Build a graph from a dump's valid lines, quarantine the rejected lines, and return the saved vertices."""
    spark = dump_lines.sparkSession
    file_kinds = ("titles", "credits", "people")
    ensure_paths_absent(spark, graph_folder, quarantine_folder)
    scanned_lines = snapshot(
        scan_lines(dump_lines.filter(col("file_kind").isin(*file_kinds)))
    ).frame
    catalog = Catalog(
        *(get_accepted_records(scanned_lines, kind) for kind in file_kinds)
    )
    with publishing(spark, quarantine_folder) as staging_folder:
        get_rejected_lines(scanned_lines).write.parquet(staging_folder)
        vertices = build.build_vertices(
            build.deduplicate_names(catalog.names), project_credits(catalog.credits)
        )
        write_graph(vertices, graph_folder)
    return read_graph(spark, graph_folder)


def repair_graph(lines: DataFrame, graph_folder: str) -> DataFrame:
    """Save a repaired copy of a saved graph, and return its vertices.

    Every edge is listed once at both endpoints, so results no longer depend on search direction.
    Dangling references, duplicate lines and isolated vertices are removed.
    """
    ensure_paths_absent(lines.sparkSession, graph_folder)
    vertices = load_vertices(lines)
    write_graph(
        build.build_vertices(vertices, snapshot(get_undirected_links(vertices)).frame),
        graph_folder,
    )
    return read_graph(lines.sparkSession, graph_folder)


def publish_graph_tables(catalog: Catalog, folder: str) -> DataFrame:
    """Save the graph as the Parquet tables `vertices` and `edges`, and return the vertices.

    Unlike in the adjacency list format, row size does not grow with vertex degree.
    """
    spark = catalog.credits.sparkSession
    with publishing(spark, folder) as staging_folder:
        edges = publish_table(
            build.build_edge_table(catalog), f"{staging_folder}/edges"
        )
        vertices = publish_table(
            build.build_vertex_table(catalog, edges), f"{staging_folder}/vertices"
        )
    return spark.read.schema(vertices.schema).parquet(f"{folder}/vertices")


def export_neighbourhood(
    catalog: Catalog, person_id: str, graph_folder: str, degrees: int = 2
) -> DataFrame:
    """Save a person's neighbourhood as a standalone graph with no dangling references, and return its vertices."""
    spark = catalog.credits.sparkSession
    ensure_paths_absent(spark, graph_folder)
    reached_vertices, links = extract_neighbourhood(
        catalog.graph(), catalog.person(person_id), degrees
    )
    write_graph(
        build.build_vertices(catalog.names, snapshot(links).frame), graph_folder
    )
    entry_counts = read_graph(spark, graph_folder).selectExpr(
        "id", "kind", "bigint(size(associations)) AS entry_count"
    )
    return reached_vertices.join(entry_counts, ["id", "kind"])
