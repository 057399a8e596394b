"""Label readings over a prediction horizon and split them chronologically without label leakage."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volute.operators.lookups import attach, materialize_for_reuse
from volute.operators.sampling import TEST_SHARE, as_fraction
from volute.operators.series import Series, next_present, position, total
from volute.sources.folders import materialize


def label_by_horizon(
    readings: DataFrame, horizon: int, test_share: float = TEST_SHARE
) -> DataFrame:
    """Return the non-failure readings followed by at least ``horizon`` more, adding ``fails_soon`` and ``split``.

    ``readings`` must be materialized, deduplicated and labelled. ``fails_soon`` is 1 if a failure occurs within the
    horizon. The latest ``test_share`` of the result is ``test``, except for readings tied with the cutoff timestamp.
    The remaining readings are ``gap`` if their horizon overlaps the test period, and ``train`` otherwise.
    """
    if horizon < 1:
        raise ValueError(f"The horizon must be at least one reading, not {horizon}")
    series = Series.plan(readings, ["pump_id"], ["ts", "reading_id"])
    measures = {"seq_no": position(), "n_readings": total("1")}
    numbered = materialize(
        series.scan(
            readings,
            measures,
            {"next_failure": next_present("if(label = 1, seq_no, NULL)")},
        )
    )
    eligible = numbered.filter(f"label = 0 AND seq_no + {horizon} <= n_readings")

    timestamps = eligible.select("ts", "reading_id")
    n_eligible = timestamps.count()
    ranked = Series.plan(timestamps, [], timestamps.columns, n_eligible).scan(
        timestamps, {"rank": position()}
    )
    cutoff = ranked.filter(
        f"rank = {math.ceil(n_eligible * as_fraction(1 - test_share))}"
    ).selectExpr("max(ts) AS cutoff")
    counts_at_cutoff = (
        attach(numbered, cutoff, [])
        .groupBy("pump_id")
        .agg(F.expr("count_if(ts <= cutoff) AS n_known"))
    )
    return attach(
        eligible, materialize_for_reuse(counts_at_cutoff), ["pump_id"]
    ).selectExpr(
        *readings.columns,
        f"if(next_failure <= seq_no + {horizon}, 1, 0) AS fails_soon",
        f"if(seq_no > n_known, 'test', if(seq_no + {horizon} > n_known, 'gap', 'train')) AS split",
    )
