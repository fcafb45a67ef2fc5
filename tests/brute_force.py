"""Naive reference implementations of cleaning, encoding and fitting, to verify the Spark jobs."""

import hashlib
from collections import Counter
from statistics import fmean

import numpy as np

COLUMNS = (
    "os",
    "network",
    "app_or_site",
    "hour_of_day",
    "bidfloor",
    "ad_size",
    "ad_type",
)

_CARRIERS = {
    **dict.fromkeys(["1", "01", "2", "02", "91", "95"], "orange"),
    **dict.fromkeys(["9", "09", "10", "11", "13"], "sfr"),
    **dict.fromkeys(["20", "21"], "bouygues"),
    **dict.fromkeys(["15", "16"], "free"),
}


def distinct_by_frequency(values) -> list:
    """Return the distinct non-null values in descending order of frequency."""
    counts = Counter(value for value in values if value is not None)
    return sorted(counts, key=lambda value: (-counts[value], value))


def bucket(key) -> int:
    text = "" if key is None else key
    return int(hashlib.md5(f"11:{text}".encode()).hexdigest()[:8], 16) % 100


def clean_rows(
    rows: list[dict], tags: list[str], history: list[dict] | None = None
) -> list[dict]:
    """Drop rows with a null os, and convert features and tag flags to categorical strings."""
    reference_rows = [row for row in history or rows if row["os"] is not None]
    os_counts = Counter(_normalize_os(row["os"]) for row in reference_rows)
    network_mode = distinct_by_frequency(row["network"] for row in reference_rows)[0]
    type_mode = distinct_by_frequency(row["ad_type"] for row in reference_rows)[0]
    mean_floor = fmean(
        row["bidfloor"] for row in reference_rows if row["bidfloor"] is not None
    )

    def clean_row(row: dict) -> dict:
        os_name = _normalize_os(row["os"])
        network_code = row["network"] or network_mode
        seconds = row["epoch_seconds"]
        size = ((row["ad_size"] or []) + [None, None])[:2]
        bid_floor = mean_floor if row["bidfloor"] is None else row["bidfloor"]
        row_tags = {
            p.upper()
            for p in (row["interests"] or "").split(",")
            if p.startswith("IAB")
        }
        return row | {
            "os": os_name if os_counts[os_name] >= 100_000 else "other",
            "network": (
                _CARRIERS.get(network_code[4:], "NA")
                if network_code.startswith("208-")
                else "other"
            ),
            "hour_of_day": None if seconds is None else f"{seconds // 3600 % 24:02d}",
            "bidfloor": np.format_float_positional(bid_floor, trim="0"),
            "ad_size": "null" if None in size else f"{size[0]}x{size[1]}",
            "ad_type": (
                type_mode if row["ad_type"] in (None, "CLICK") else row["ad_type"]
            ),
            "label": int(bool(row.get("label"))),
            **{tag: str(int(tag in row_tags)) for tag in tags},
        }

    return [clean_row(row) for row in rows if row["os"] is not None]


class CategoryEncoder:
    """Category-to-index mappings fitted on cleaned rows."""

    def __init__(self, rows: list[dict], tags: list[str]):
        self.numbers = {
            feature: {
                value: n
                for n, value in enumerate(
                    distinct_by_frequency(r[feature] for r in rows)
                )
            }
            for feature in (*COLUMNS, *tags)
        }

    def indexes(self, rows: list[dict]) -> np.ndarray:
        features = self.numbers.items()
        return np.array(
            [
                [mapping.get(r[name], len(mapping)) for name, mapping in features]
                for r in rows
            ]
        )

    def one_hot(self, rows: list[dict]) -> np.ndarray:
        widths = np.array([len(mapping) + 1 for mapping in self.numbers.values()])
        vectors = np.zeros((len(rows), widths.sum()))
        np.put_along_axis(
            vectors, self.indexes(rows) + widths.cumsum() - widths, 1.0, axis=1
        )
        return vectors


class HistoryDataset:
    """Cleaned rows, their train/test split, and an encoder fitted on the training set."""

    def __init__(self, raw_rows: list[dict], tags: list[str], key: str = "row_id"):
        self.rows = clean_rows(raw_rows, tags)
        self.train = [row for row in self.rows if bucket(row[key]) < 80]
        self.test = [row for row in self.rows if bucket(row[key]) >= 80]
        self.encoder = CategoryEncoder(self.train, tags)


def fit_predict_one_hot(
    train: list[dict], rows: list[dict], tags: list[str], penalty=0.0275, l1_share=0.0
) -> np.ndarray:
    """Fit the main model to convergence on ``train`` and predict probabilities for ``rows``."""
    encoder = CategoryEncoder(train, tags)
    model = ElasticNetLogisticRegression(
        encoder.one_hot(train), get_labels(train), penalty, l1_share
    )
    return model.probabilities(encoder.one_hot(rows))


def get_labels(rows: list[dict]) -> np.ndarray:
    return np.array([row["label"] for row in rows])


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


class ElasticNetLogisticRegression:
    """Class-weighted elastic-net logistic regression, by accelerated proximal gradient descent."""

    def __init__(
        self, x: np.ndarray, y: np.ndarray, penalty: float, l1_share: float = 0.0
    ):
        self._x, self._y = x, y
        self._l1 = penalty * l1_share
        self._l2 = penalty * (1 - l1_share)
        weights = np.where(y == 1, 0.985, 0.015)
        self._shares = weights / weights.sum()
        mean = self._shares @ x
        has_variance = np.ptp(x, axis=0) > 0
        variance = self._shares @ (x - mean) ** 2 / (1 - self._shares @ self._shares)
        self._deviations = np.sqrt(variance) * has_variance

        scale = np.divide(
            1, self._deviations, out=np.zeros(len(mean)), where=has_variance
        )
        solution = self._solve(np.column_stack([(x - mean) * scale, np.ones(len(y))]))
        self.coefficients = solution[:-1] * scale
        self.intercept = solution[-1] - mean @ self.coefficients

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return sigmoid(x @ self.coefficients + self.intercept)

    def objective(self, coefficients: np.ndarray, intercept: float) -> float:
        margins = self._x @ coefficients + intercept
        scaled = coefficients * self._deviations
        loss = self._shares @ (np.logaddexp(0, margins) - self._y * margins)
        return loss + self._l1 * np.abs(scaled).sum() + self._l2 / 2 * scaled @ scaled

    def _solve(self, z: np.ndarray) -> np.ndarray:
        step_size = 4 / np.linalg.eigvalsh(z.T @ (z * self._shares[:, None]))[-1]
        current = lookahead = np.zeros(z.shape[1])
        for _ in range(20_000):
            updated = (
                lookahead
                - step_size * (self._shares * (sigmoid(z @ lookahead) - self._y)) @ z
            )
            soft_thresholded = np.sign(updated) * np.maximum(
                np.abs(updated) - step_size * self._l1, 0
            )
            updated[:-1] = soft_thresholded[:-1] / (1 + step_size * self._l2)
            if np.abs(updated - lookahead).max() < 1e-9:
                return updated
            current, lookahead = updated, updated + 0.8 * (updated - current)
        raise AssertionError("the brute-force fit did not converge")


def roc_area(scores, y) -> float:
    """Return ROC AUC: the fraction of click/non-click pairs ranked correctly (ties count half)."""
    scores, y = np.asarray(scores), np.asarray(y)
    return float((np.sign(scores[y == 1][:, None] - scores[y == 0]) + 1).mean() / 2)


def components(x: np.ndarray, k: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` principal components as columns, and their explained variance ratios."""
    _, singular_values, directions = np.linalg.svd(
        x - x.mean(axis=0), full_matrices=False
    )
    return directions[:k].T, (singular_values**2 / (singular_values**2).sum())[:k]


def weighted_gini(y: np.ndarray) -> float:
    """Return the Gini impurity multiplied by the row count."""
    return 2 * y.sum() * (1 - y.mean()) if len(y) else 0.0


def greedy_tree_weighted_gini(
    x: np.ndarray, y: np.ndarray, max_depth: int = 5, n_bins: int = 32
) -> float:
    """Return the total weighted leaf impurity of a greedy decision tree on equal-frequency bins."""
    thresholds = np.quantile(x, np.arange(1, n_bins) / n_bins, axis=0)
    left_masks = (x[:, None, :] <= thresholds).reshape(len(y), -1)

    def compute_subtree_impurity(indices: np.ndarray, remaining_depth: int) -> float:
        if not remaining_depth or not weighted_gini(y[indices]):
            return weighted_gini(y[indices])
        splits = ((indices[mask], indices[~mask]) for mask in left_masks[indices].T)
        best_split = min(
            splits,
            key=lambda split: weighted_gini(y[split[0]]) + weighted_gini(y[split[1]]),
        )
        return sum(
            compute_subtree_impurity(child, remaining_depth - 1) for child in best_split
        )

    return compute_subtree_impurity(np.arange(len(y)), max_depth)


def _normalize_os(os: str) -> str:
    return "windows" if "windows" in os.lower() else os.lower()
