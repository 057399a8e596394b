"""SQL expressions for a failure classifier's confusion matrix and evaluation metrics."""

CONFUSION_COUNTS = ("tn", "fp", "fn", "tp")

# The Matthews correlation multiplies in doubles because its products overflow a bigint at 60,000 per factor.
METRIC_FORMULAS = {
    "accuracy": "try_divide(tp + tn, tp + tn + fp + fn)",
    "precision": "coalesce(try_divide(tp, tp + fp), 1D)",
    "recall": "coalesce(try_divide(tp, tp + fn), 0D)",
    "f1": "coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0D)",
    "mcc": """coalesce(try_divide(double(tp) * tn - double(fp) * fn,
                                  sqrt(double(tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))), 0D)""",
    "false_positive_rate": "try_divide(fp, fp + tn)",
    "false_discovery_rate": "try_divide(fp, fp + tp)",
}


def confusion_counts(
    flagged: str, positives: str = "label", negatives: str = "1 - label"
) -> list[str]:
    """Build the four confusion matrix aggregates from per-row counts of positives (failures) and negatives."""
    return [
        f"sum(if({flagged}, 0, {negatives})) AS tn",
        f"sum(if({flagged}, {negatives}, 0)) AS fp",
        f"sum(if({flagged}, 0, {positives})) AS fn",
        f"sum(if({flagged}, {positives}, 0)) AS tp",
    ]


def metrics(*names: str) -> list[str]:
    """Build a select list of the named metrics (default: all) from columns ``tn``, ``fp``, ``fn`` and ``tp``."""
    return [f"{METRIC_FORMULAS[name]} AS {name}" for name in names or METRIC_FORMULAS]


def log_loss(log_odds: str, label: str = "label") -> str:
    """Compute the logistic loss of one prediction in a numerically stable form that cannot overflow."""
    negative_margin = f"if({label} = 1, -{log_odds}, {log_odds})"
    return f"(greatest({negative_margin}, 0D) + log1p(exp(-abs({log_odds}))))"
