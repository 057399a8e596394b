"""Check that sliced windows match a single window over the whole series for any slice boundaries."""

from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from volute.operators import series as s
from volute.operators.lookups import create_local_df
from volute.operators.series import Series

SCHEMA = "pump int, at int, value long"
MEASURES = {
    "last_present": s.last_present("value"),
    "next_present": s.next_present("value"),
    "previous": s.previous("value"),
    "following": s.following("at"),
    "running_min": s.running_min("value"),
    "running_max": s.running_max("value"),
    "earlier_max": s.earlier_max("value"),
    "running_sum": s.running_sum("coalesce(value, 0)"),
    "total": s.total("coalesce(value, 0)"),
    "position": s.position(),
}

places = st.tuples(st.sampled_from([None, 1, 2]), st.integers(0, 15))


def nulls_first(place: tuple) -> tuple:
    return (place[0] or 0, place[1])


def compute_expected_measures(rows: list[tuple]) -> list[dict]:
    results = []
    for _, group in groupby(sorted(rows, key=nulls_first), key=lambda row: row[0]):
        pump_rows = list(group)
        for n, row in enumerate(pump_rows):
            frames = pump_rows[:n], pump_rows[: n + 1], pump_rows[n:]
            preceding, through_current, from_current = (
                [value for *_, value in frame if value is not None] for frame in frames
            )
            results.append(
                dict(zip(("pump", "at", "value"), row))
                | {
                    "last_present": through_current[-1] if through_current else None,
                    "next_present": from_current[0] if from_current else None,
                    "previous": preceding[-1] if preceding else None,
                    "following": pump_rows[n + 1][1] if pump_rows[n + 1 :] else None,
                    "running_min": min(through_current, default=None),
                    "running_max": max(through_current, default=None),
                    "earlier_max": max(preceding, default=None),
                    "running_sum": sum(through_current),
                    "total": sum(preceding + from_current),
                    "position": n + 1,
                }
            )
    return results


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    values=st.dictionaries(places, st.none() | st.integers(-9, 9), min_size=10),
    cuts=st.sets(places, max_size=9),
    n_repeats=st.integers(0, 20),
    names=st.sets(st.sampled_from(sorted(MEASURES)), min_size=3),
)
def test_results_do_not_depend_on_slice_boundaries(
    spark, values, cuts, n_repeats, names
):
    rows = [(*row_key, value) for row_key, value in values.items()]
    series = Series(["pump"], ["at"], sorted(cuts, key=nulls_first))
    df = create_local_df(spark, rows + rows[:n_repeats], SCHEMA)
    result_df = series.scan(
        df, {name: MEASURES[name] for name in sorted(names)}, distinct=n_repeats > 0
    )
    actual = [row.asDict() for row in sorted(result_df.collect(), key=nulls_first)]
    assert actual == [
        {name: row[name] for name in result_df.columns}
        for row in compute_expected_measures(rows)
    ]


@pytest.mark.parametrize(
    "time",
    ["id", "0", "if(id % 2 = 0, 0, id * id)"],
    ids=["steady", "stuck", "bunched"],
)
def test_hot_key_is_split_across_partitions(spark, monkeypatch, time):
    monkeypatch.setattr(s, "MANY_ROWS", 1)
    df = spark.range(150_000).selectExpr(
        "if(id % 3 = 0, -1, id % 500) AS pump", f"{time} AS at", "id"
    )
    series = Series.plan(df, ["pump"], ["at", "id"])
    assert {pump for pump, *_ in series.cuts} == {-1}
    result_df = series.scan(df, {"place": s.position()}).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    hot_key_rows = result_df.toPandas().query("pump < 0")
    assert hot_key_rows.task.value_counts().max() < len(hot_key_rows) / 2
    assert hot_key_rows.sort_values(["at", "id"]).place.tolist() == list(
        range(1, 50_001)
    )


def test_heavily_duplicated_rows_are_deduplicated_before_window(spark):
    df = spark.range(90_000).selectExpr("1 AS pump", "if(id % 3 = 0, 0, id) AS at")
    result_df = Series.plan(df, ["pump"], ["at"]).scan(
        df, {"place": s.position()}, distinct=True
    )
    assert "Deduplicate" in result_df._jdf.queryExecution().analyzed().toString()
    assert tuple(result_df.selectExpr("count(*)", "max(place)").first()) == (
        60_001,
        60_001,
    )


def test_slice_count_is_bounded(spark, monkeypatch):
    monkeypatch.setattr(s, "MAX_SLICES", 10)
    assert 5 <= len(Series.plan(spark.range(2_000_000), [], ["id"]).cuts) <= 20


@pytest.mark.parametrize(
    "time", ["id", "if(id % 3 = 0, 0, id)"], ids=["steady", "flooded"]
)
def test_large_sample_is_sorted_in_multiple_range_partitions(spark, monkeypatch, time):
    monkeypatch.setattr(s, "SAMPLES_PER_TASK", 300)
    df = spark.range(150_000).selectExpr(f"{time} AS at")
    series = Series.plan(df, [], ["at"])
    assert list(series.cuts) == sorted(series.cuts)
    assert 24 <= len(series.cuts) <= 40
    actual = (
        series.scan(df, {"place": s.position()}, distinct=True)
        .toPandas()
        .sort_values("at")
    )
    assert actual.place.tolist() == list(range(1, df.distinct().count() + 1))


@pytest.mark.parametrize("n_cuts", [3, 4, 16, 37])
def test_multilevel_boundary_lookup_assigns_rows_to_correct_slices(
    spark, monkeypatch, n_cuts
):
    monkeypatch.setattr(s, "BITS_PER_NODE", 2)
    series = Series([], ["id"], [(3 * n,) for n in range(1, n_cuts + 1)])
    slice_size = s.Measure(
        "1", "count(*) OVER {whole}", "count(*)", "{value}", merge="{own}"
    )
    result_df = series.scan(
        spark.range(3 * n_cuts + 3), {"place": s.position(), "slice_size": slice_size}
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (n, n + 1, 3) for n in range(3 * n_cuts + 3)
    ]
