from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from netsift.models.statistics import FlowStatistics, load_statistics, save_statistics
from netsift.operators.drift import distribution_shift
from netsift.plans.flow_queries import load_flows
from netsift.plans.new_flows import FlowHistory, new_flow_features_job, score_new_flows_job, split_history
from netsift.schemas import STANDARDIZED_COLUMNS

HALF_MS = 5000
FANS = ["fan_out_src", "fan_in_dst", "fan_in_src", "fan_out_dst"]


def plain_fan_counts(rows, seen):
    """The four counts of each row over the flows ``seen``, by looking at all of them."""
    out = []
    for r in rows.itertuples():
        near = seen[(seen.bidirectional_first_seen_ms - r.bidirectional_first_seen_ms).abs() <= HALF_MS]
        out.append([near[near.src_ip == r.src_ip].dst_ip.nunique(), near[near.dst_ip == r.dst_ip].src_ip.nunique(),
                    near[near.dst_ip == r.src_ip].src_ip.nunique(), near[near.src_ip == r.dst_ip].dst_ip.nunique()])
    return np.array(out, float).reshape(-1, 4)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_new_flows_are_measured_with_the_statistics_of_history(spark, request, folder):
    folder = request.getfixturevalue(folder)
    flows = FlowHistory(spark, folder).flows.toPandas().sort_values(["exported_at", "flow_id"], ignore_index=True)
    flows["bidirectional_duration_ms"] = flows.bidirectional_last_seen_ms - flows.bidirectional_first_seen_ms
    cut = int(0.8 * len(flows))
    history, new = flows[:cut].copy(), flows[cut:].copy()
    if len(history) > 1000:  # Looking at every flow for every other takes long: check a part of the new ones.
        new = new[:100]
        history[FANS] = FlowHistory(spark, folder).history.toPandas().set_index("flow_id").loc[
            history.flow_id, FANS].to_numpy()
    else:
        history[FANS] = plain_fan_counts(history, history)
    new[FANS] = plain_fan_counts(new, flows)

    got = new_flow_features_job(spark, folder).toPandas().set_index("flow_id")
    assert len(got) == len(flows) - cut and got.index.is_unique
    got = got.loc[new.flow_id]
    for c in STANDARDIZED_COLUMNS:
        old = history[c].astype(float)
        expected = (new[c].astype(float) - old.mean()) / (old.std(ddof=0) or np.inf)
        assert np.allclose(got[c].astype(float), expected, rtol=1e-9, atol=1e-9, equal_nan=True), c
    busy = new.bidirectional_packets > history.bidirectional_packets.quantile(0.95)
    flooded = new.fan_in_dst > history.fan_in_dst.quantile(0.95)
    quick = new.bidirectional_mean_piat_ms < history.bidirectional_mean_piat_ms.quantile(0.05)
    assert (got.potential_ddos.to_numpy() == (busy & flooded & quick).to_numpy()).all()


def test_history_ends_between_equal_export_times(spark):
    rows = [(i, datetime(2026, 3, 2, 0, 0, i // 4)) for i in range(11)]
    flows = spark.createDataFrame(rows[::-1], "flow_id long, exported_at timestamp")
    for max_rows in (1000, 5):
        old, new = split_history(flows, 0.8, max_rows)
        assert sorted(r[0] for r in old.collect()) == list(range(8)) and new.count() == 3
    old, new = split_history(flows.limit(0))
    assert old.count() == new.count() == 0


def test_statistics_survive_storage(spark, tmp_path):
    stats = FlowStatistics({"a": (1.5, 0.1), "b": (None, None)}, {"packets_q05": 3.0, "bytes_q95": None})
    save_statistics(spark, FlowStatistics({}, {}), str(tmp_path))
    save_statistics(spark, stats, str(tmp_path))
    assert load_statistics(spark, str(tmp_path)) == stats


def test_no_new_flow_is_dropped_when_scored(spark, small_dir):
    scored = score_new_flows_job(spark, small_dir).toPandas()
    flows = load_flows(spark, small_dir).count()
    assert len(scored) == flows - int(0.8 * flows) and scored.flow_id.is_unique
    assert scored.score.between(0, 1).all() and ((scored.score > 0.5) == (scored.prediction == 1)).all()


def test_shift_of_distributions(spark):
    nan = float("nan")
    old = spark.createDataFrame([(1.0, 1, None), (2.0, 1, None), (3.0, 1, None), (4.0, 1, None), (None, None, None)], "x double, same long, none double")
    new = spark.createDataFrame([(3.0, 1, 5.0), (4.0, 1, None), (5.0, 2, None), (6.0, 2, nan), (nan, None, nan)], "x double, same long, none double")
    for max_rows in (1000, 0):
        got = {r.column_name: tuple(r)[1:] for r in distribution_shift(old, new, ["x", "same", "none"], max_rows).collect()}
        assert got["x"] == (4, 4, pytest.approx(2 / 1.25**0.5), 0.5)
        assert got["same"] == (4, 4, None, 0.5) and got["none"] == (0, 1, None, None)


def test_shift_equals_a_plain_comparison(spark):
    draw = np.random.default_rng(5)
    old, new = draw.normal(size=3000).round(2), draw.gamma(2, size=700).round(2)
    frames = [spark.createDataFrame(pd.DataFrame({"x": v})) for v in (old, new)]
    at = np.union1d(old, new)
    expected = np.abs(np.searchsorted(np.sort(old), at, "right") / 3000 - np.searchsorted(np.sort(new), at, "right") / 700).max()
    for max_rows in (10_000, 0):
        assert distribution_shift(*frames, ["x"], max_rows).first().ks == pytest.approx(expected)
