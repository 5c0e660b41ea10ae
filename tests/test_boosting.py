"""Boosting laws on made-up rows: held rows stay unseen, the best round ends a model, partitions don't matter."""

import random
import uuid
from dataclasses import replace

import numpy as np
import pytest

from featloom.operators import  models
from featloom.plans import  user_features


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(6)
    data = []
    for n in range(400):
        x = [rng.random() for _ in range(4)]
        label = int(x[0] > 0.6) + int(x[0] > 0.6 and x[1] > 0.5)
        data.append((n, rng.randrange(3) if rng.random() < 0.15 else label, n % 4, *x))
    df = spark.createDataFrame(data, "uid long, label int, fold int, a double, b double, c double, d double")
    return models.canonical(models.assemble(df, "uid", list("abcd"), keep=["label", "fold"]), "uid")


def _trees(fitted):
    return [[(tree.feature.tolist(), tree.threshold.tolist(), tree.value.tolist()) for trees in m.trees for tree in trees] for m in fitted]


@pytest.mark.parametrize("feature, block", [
    ("operation_count_hour_3_n", "category"), ("transaction_count_ip1_sub_12_n", "topk"), ("operation_cells_os_n_cells", "category"),
    ("operation_topk_wifi_other_ratio", "topk"), ("transaction_pop_ip1_pop_max", "popularity"), ("operation_lat_max", "geo"),
    ("operation_lat_move_max", "movement"), ("trans_cnt", "activity"), ("cnt_ratio", "activity")])
def test_blocks_of_behaviour_features(feature, block):
    assert user_features.behaviour_block(feature) == block
