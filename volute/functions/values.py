"""SQL expressions for validating sensor values and scores, and for deriving labels and flags."""

from volute.functions.sql import quoted, text
from volute.schema import BROKEN, NORMAL, RECOVERING

FLAG_THRESHOLD = 0.5


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null. Spark sorts NaN above infinity, so one comparison covers both."""
    return f"if(abs({value}) < double('inf'), {value}, NULL)"


def has_status(status: str, column: str = "machine_status") -> str:
    """Check whether the column exactly equals ``status``. A null status evaluates to false."""
    return f"({quoted(column)} <=> {text(status)})"


def failure_label(column: str = "machine_status", positive_status: str = BROKEN) -> str:
    """Return 1 for a failure and 0 for any other status, including a recovering or unknown one."""
    return f"int({has_status(positive_status, column)})"


def is_known_status(column: str = "machine_status") -> str:
    """Check whether the status exactly matches one of the three valid pump statuses."""
    return (
        "("
        + " OR ".join(
            has_status(status, column) for status in (NORMAL, RECOVERING, BROKEN)
        )
        + ")"
    )


def count_missing(columns: list[str]) -> str:
    """Count the sensor values in a row that are null, NaN or infinite."""
    return (
        "("
        + " + ".join(
            ["0", *(f"int({finite_or_null(quoted(name))} IS NULL)" for name in columns)]
        )
        + ")"
    )


def valid_score(score: str) -> str:
    """Return the score if it is in [0, 1], otherwise null. Detectors log null, NaN or -1 when scoring fails."""
    return f"if({score} >= 0 AND {score} <= 1, {score}, NULL)"


def is_flagged(probability: str) -> str:
    """Check whether a failure probability exceeds ``FLAG_THRESHOLD``."""
    return f"({probability} > {FLAG_THRESHOLD}D)"


def predicted_label(probability: str) -> str:
    """Return the predicted class (1 or 0), or null if the probability is null."""
    return f"int({is_flagged(probability)})"


def logistic(log_odds: str) -> str:
    """Convert log-odds to a probability with the sigmoid function."""
    return f"(1 / (1 + exp(-({log_odds}))))"
