import re
from itertools import combinations

from postlytics import limits
from postlytics.operators.communities import louvain
from postlytics.sources.tables import create_small_table
from postlytics.sources.workspace import LoopState
from tests.compare import plan_of


def test_labels_under_broadcast_limit_are_not_broadcast_every_iteration(
    spark, monkeypatch
):
    plans, original_advance = [], LoopState.advance

    def record_plan_and_advance(state, df):
        plans.append(plan_of(df))
        return original_advance(state, df)

    monkeypatch.setattr(LoopState, "advance", record_plan_and_advance)
    monkeypatch.setattr(limits, "BROADCAST_ROWS", 10)
    cliques = [[0, 1, 2, 3], [4, 5, 6, 7]]
    edges = [
        (3, 4, 1),
        *((*pair, 5) for clique in cliques for pair in combinations(clique, 2)),
    ]
    result = louvain(
        create_small_table(spark, edges, "source bigint, target bigint, weight bigint")
    ).toPandas()
    assert (
        sorted(sorted(nodes) for _, nodes in result.groupby("community").node)
        == cliques
    )
    assert set(re.findall(r"BroadcastHashJoin \[(\w+)", "".join(plans))) == {"_bucket"}
