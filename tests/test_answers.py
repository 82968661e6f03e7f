import pytest

from castweave.jobs.search import load_search_engine
from castweave.plans.snapshots import snapshot
from tests import brute_force
from tests.builders import adjacency_lines, requests, rows, chain_links

CHAIN_LINES = [
    f"{v}\t{v.upper()}\t[{', '.join(neighbours)}]"
    for v, neighbours in brute_force.undirected_adjacency(chain_links(8)).items()
]
SAMPLE_GRAPH_LINES = [
    "nAda\tAda Vale\t[tDusk, tLost]",
    "nAda2\tAda Vale\t[tDusk]",
    "nAda3\tAda Vale\t[tDawn]",
    "nMid\t\\N\t[tDusk, tDawn]",
    "nZoe\tZoë  Ash\t[tDawn, tLost]",
    "nUnlisted\tUna\t[tDawn]",
    "tDusk\tDusk\t[nAda, nAda2, nMid, nNoLine]",
    "tDawn\tDawn\t[nMid, nZoe, nAda3]",
    "tBiopic\tAda Vale\t[tDusk, nZoe]",
]
ADA = ("Ada Vale", "Dusk")
ZOE = ("Zoë  Ash", "Dawn")
UNA = ("Una", "Dawn")
REQUEST_CASES = {
    "two degrees": (*ADA, *ZOE),
    "namesake in another title": ("Ada Vale", "Dawn", *ZOE),
    "same person": (*ADA, *ADA),
    "along a one-way entry": (*UNA, *ZOE),
    "against a one-way entry": (*ZOE, *UNA),
    "wrong case": ("ada vale", "Dusk", None, None),
    "swapped name and title": (*ADA, "Dawn", "Zoë  Ash"),
    "six degrees": ("N0", "T0", "N6", "T5"),
    "seven degrees": ("N0", "T0", "N7", "T6"),
    "asked again": (*ADA, *ZOE),
}


@pytest.fixture(scope="module")
def asked(spark):
    return requests(spark, *REQUEST_CASES.values())


@pytest.fixture(scope="module")
def answers(spark, asked):
    return snapshot(
        load_search_engine(
            adjacency_lines(spark, *CHAIN_LINES, *SAMPLE_GRAPH_LINES)
        ).answer(asked)
    ).frame


@pytest.fixture(scope="module")
def answer_to(answers):
    return dict(
        zip(REQUEST_CASES, answers.orderBy("request_id").collect(), strict=True)
    )


@pytest.mark.parametrize(
    ("question", "expected"),
    [
        ("two degrees", ("nAda", "nZoe", "found", 2)),
        ("namesake in another title", ("nAda3", "nZoe", "found", 1)),
        ("same person", ("nAda", "nAda", "found", 0)),
        ("along a one-way entry", ("nUnlisted", "nZoe", "found", 1)),
        ("against a one-way entry", ("nZoe", "nUnlisted", "no_path", None)),
        ("wrong case", (None, None, "unknown_source", None)),
        ("swapped name and title", ("nAda", None, "unknown_target", None)),
        ("six degrees", ("n0", "n6", "found", 6)),
        ("seven degrees", ("n0", "n7", "no_path", None)),
        ("asked again", ("nAda", "nZoe", "found", 2)),
    ],
)
def test_answer_has_expected_ids_status_and_degrees(answer_to, question, expected):
    answer = answer_to[question]
    assert (
        answer.source_id,
        answer.target_id,
        answer.status,
        answer.degrees,
    ) == expected


@pytest.mark.parametrize(
    ("question", "report"),
    [
        (
            "two degrees",
            "Ada Vale was in Dusk with \\N\n\\N was in Dawn with Zoë  Ash\nZoë  Ash was found in 2 steps",
        ),
        (
            "along a one-way entry",
            "Una was in Dawn with Zoë  Ash\nZoë  Ash was found in 1 steps",
        ),
        ("same person", "Ada Vale was found in 0 steps"),
        ("seven degrees", "No Connections Found"),
        ("wrong case", None),
    ],
)
def test_report_wording(answer_to, question, report):
    assert answer_to[question].report == report
