"""Column names and constants shared by all telemetry tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

SENSOR_PREFIX = "sensor_"
N_SENSORS = 20

# Machine statuses reported by a pump. Comparisons are case- and whitespace-sensitive.
NORMAL = "NORMAL"
RECOVERING = "RECOVERING"
BROKEN = "BROKEN"

SEED = 42


def sensor_names(n_sensors: int) -> tuple[str, ...]:
    """Return the column names for ``n_sensors`` sensors: ``sensor_00``, ``sensor_01``, ..."""
    return tuple(f"{SENSOR_PREFIX}{index:02d}" for index in range(n_sensors))


def component_names(n_components: int) -> tuple[str, ...]:
    """Return the column names for ``n_components`` principal components: ``pc1``, ``pc2``, ..."""
    return tuple(f"pc{rank}" for rank in range(1, n_components + 1))


SENSORS = sensor_names(N_SENSORS)
COMPONENTS = component_names(3)


def sensor_columns(df: DataFrame) -> list[str]:
    """Return the sensor columns of ``df`` in schema order."""
    return [name for name in df.columns if name.startswith(SENSOR_PREFIX)]


def feature_columns(df: DataFrame) -> list[str]:
    """Return the model feature columns: the sensors in ``df``, followed by operating hours."""
    return [*sensor_columns(df), "operational_hr"]


def all_sensor_exprs(df: DataFrame) -> list[str]:
    """Return select expressions for all sensors, with nulls for dropped ones, so reports have a fixed schema."""
    existing_cols = set(sensor_columns(df))
    return [
        name if name in existing_cols else f"double(NULL) AS {name}"
        for name in sorted(existing_cols.union(SENSORS))
    ]


def require_columns(df: DataFrame, required_cols: Iterable[str]) -> DataFrame:
    """Return ``df`` unchanged, or raise ``ValueError`` if any required column is missing."""
    existing_cols = set(df.columns)
    missing_cols = [name for name in required_cols if name not in existing_cols]
    if missing_cols:
        raise ValueError(f"The input lacks required columns: {', '.join(missing_cols)}")
    return df
