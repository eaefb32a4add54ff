"""Tests for word hashing, packed shuffles and connected components."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskscope.llm.support.components import connected_components
from riskscope.llm.support.packets import PACKET_SCHEMA, ShuffleGroups, pack, unpack
from riskscope.llm.support.tasks import batch_slices, ship_package
from riskscope.llm.support.words import split_words
from riskscope.sources.local import local_frame
from tests.llm import brute_force
from tests.llm.support import collect_sorted_rows


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("aAzZ@[`É\0\x08\t\r\x0e \xa0", max_size=40)),
    st.booleans(),
)
def test_hashes_match_if_and_only_if_words_match(texts, lowercase):
    column = pa.array(["left out", *texts], pa.string())[1:]
    hashes = split_words(column, lowercase).hashes
    expected = [brute_force.words(text, lowercase) for text in texts]
    assert hashes.lengths.tolist() == list(map(len, expected))
    all_words = [word for words in expected for word in words]
    assert (
        len(set(zip(all_words, hashes.values)))
        == len(set(all_words))
        == len(set(hashes.values))
    )


def test_batch_slices_are_bounded_and_cover_every_row():
    texts = pa.array(["x" * 5000, None, *["y" * 36] * 50])
    batches = list(batch_slices(texts, 1000))
    assert [row for batch in batches for row in range(52)[batch]] == list(range(52))
    assert max(batch.stop - batch.start for batch in batches) <= 11


def test_packet_round_trip_preserves_extreme_values():
    columns = [
        np.array([-(2**63), 0, 2**63 - 1]),
        np.array([3, 255, 256]),
        np.ones(3, bool),
    ]
    unpacked = unpack(pack(np.array([0, 5, 5]), columns), ["i8", "i8", "?"])
    assert [column.tolist() for column in unpacked] == [
        column.tolist() for column in columns
    ]


def test_multi_stage_shuffle_routes_records_to_target_group(spark):
    ship_package(spark)
    groups = ShuffleGroups(30, fan_out=4)
    values = np.arange(-500, 500)
    packets = groups.send(values % 30, values)
    assert len(packets) <= 4

    def unpack_group(key: tuple, group_packets: pa.Table) -> pa.Table:
        [group_values] = unpack(group_packets, ["i8"])
        return pa.table(
            {
                "value": group_values,
                "target": np.full(len(group_values), key[0].as_py()),
            }
        )

    grouped = groups.gather(spark.createDataFrame(packets, PACKET_SCHEMA))
    actual = collect_sorted_rows(
        grouped.applyInArrow(unpack_group, "value long, target long")
    )
    assert actual == [(value, value % 30) for value in values]


@pytest.mark.parametrize("per_group", [40, 1000])
def test_path_and_star_graphs_each_form_one_component(spark, tmp_path, per_group):
    path_nodes = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((150, leaf) for leaf in range(100, 200) if leaf != 150),
    ]
    edges_df = local_frame(
        spark, [(max(edge), min(edge)) for edge in edges * 2], "id long, root long"
    )
    expected = [(node, node // 100 * 100) for node in [*range(1, 60), *range(101, 200)]]
    assert (
        collect_sorted_rows(connected_components(edges_df, str(tmp_path), per_group))
        == expected
    )
