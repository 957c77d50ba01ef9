import re
from random import Random

import numpy as np
import pytest

from logweir.operators import link_graph
from logweir.operators.components import connected_components
from logweir.plans import visitors, visitors_sql
from tests.builders import make_child_session, make_df
from tests.compare import assert_same_rows, create_duckdb_with_views
from tests.executions import executed_plans

LINK_SCHEMA = "from_page string, to_page string, transition_count bigint"

# Covers a hub, dangling nodes, a chain with a shortcut, an edge back to the home page, and a cycle unreachable from it.
LINKS = [
    *(("/", f"/leaf{i}", i + 1) for i in range(6)),
    *((f"/chain{i}", f"/chain{i + 1}", 2) for i in range(6)),
    ("/", "/chain0", 5),
    ("/leaf3", "/chain4", 1),
    ("/leaf2", "/chain4", 1),
    ("/chain6", "/", 1),
    ("/x", "/y", 1),
    ("/y", "/x", 9),
]


def reference_page_rank(links: list[tuple], damping: float = 0.85) -> list[tuple]:
    pages = sorted({page for link in links for page in link[:2]})
    transitions = np.zeros((len(pages), len(pages)))
    for source, target, count in links:
        transitions[pages.index(target), pages.index(source)] = count
    transitions[:, transitions.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(pages)) - damping * transitions / transitions.sum(axis=0)
    return list(
        zip(
            pages,
            np.linalg.solve(
                coefficients, np.full(len(pages), (1 - damping) / len(pages))
            ).tolist(),
        )
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_page_importance_matches_reference_pagerank(
    spark, data_root, data_dirs, tables
):
    data_dir = data_root / "sf0.01" if tables == "sample" else data_dirs[tables]
    links = [
        row[:3]
        for row in create_duckdb_with_views(data_dir)
        .sql(visitors_sql.PAGE_TRANSITIONS)
        .fetchall()
    ]
    assert_same_rows(
        visitors.page_importance(spark, str(data_dir)), reference_page_rank(links)
    )


@pytest.mark.side_by_side
def test_pagerank_is_unchanged_by_hub_salting(spread_spark):
    ranks_df = link_graph.compute_pagerank(
        make_df(spread_spark, LINKS, LINK_SCHEMA), links_per_partition=4
    )
    assert_same_rows(ranks_df, reference_page_rank(LINKS))


def test_small_graph_is_distributed_across_tasks(spark):
    links_df = make_df(spark, LINKS, LINK_SCHEMA)
    with executed_plans(spark) as plans:
        link_graph.compute_pagerank(links_df, tolerance=1)
    assert re.search(
        r"hashpartitioning\(page#\d+, 4\)", plans[-2]
    ) and "Arrow" not in "".join(plans)
    with executed_plans(spark) as plans:
        link_graph.click_depth(links_df)
    assert sum("_follow_links" in plan for plan in plans) > 1


@pytest.mark.side_by_side
def test_pagerank_of_empty_graph_is_empty(spark):
    assert link_graph.compute_pagerank(make_df(spark, [], LINK_SCHEMA)).isEmpty()


@pytest.mark.side_by_side
@pytest.mark.parametrize("links_per_partition", [1, 4, 100])
def test_click_depth_finds_shortest_paths(spread_spark, links_per_partition):
    expected = [
        ("/", 0, None),
        *((page, 1, "/") for page in ["/chain0", *(f"/leaf{i}" for i in range(6))]),
        *(
            (f"/chain{n}", clicks, f"/chain{n - 1}")
            for n, clicks in {1: 2, 2: 3, 3: 4, 5: 3, 6: 4}.items()
        ),
        ("/chain4", 2, "/leaf2"),
        ("/x", None, None),
        ("/y", None, None),
    ]
    links_df = make_df(spread_spark, LINKS, LINK_SCHEMA)
    assert_same_rows(
        link_graph.click_depth(links_df, links_per_partition=links_per_partition),
        expected,
    )


@pytest.mark.side_by_side
def test_click_depth_is_unbounded_and_null_without_home_page(spark):
    chain_df = make_df(
        spark, [(f"/{i}", f"/{i + 1}", 1) for i in range(2000)], LINK_SCHEMA
    )
    assert (
        link_graph.click_depth(chain_df, home="/0")
        .where("page = '/2000'")
        .first()
        .min_clicks
        == 2000
    )
    assert (
        link_graph.click_depth(chain_df)
        .where("min_clicks is null and previous_page is null")
        .count()
        == 2001
    )


@pytest.mark.side_by_side
def test_connected_components_merges_long_chains_across_partitions(spread_spark):
    nodes = [f"n{i}" for i in Random(2).sample(range(1000), 200)]
    components = [nodes[:150], nodes[150:198], nodes[198:]]
    edges = [
        edge for component in components for edge in zip(component, component[1:])
    ] + [("alone", "alone"), (nodes[0], nodes[9])]
    session = make_child_session(
        spread_spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}
    )
    expected = [
        (node, min(component))
        for component in components
        for node in component
        if node != min(component)
    ]
    assert_same_rows(
        connected_components(make_df(session, edges, "one string, other string")),
        expected,
    )
