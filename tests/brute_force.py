"""Brute-force reference implementations that process all rows in memory."""

import math
import re
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd

from coldfit.datasets import LABEL
from coldfit.linalg.elastic_net import minimize_elastic_net

NULL_TOKENS = {"", "NA", "N/A", "NaN", "NULL"}


def table(data_dir, name):
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def finite_rows(pdf, columns):
    return pdf[np.isfinite(pdf[list(columns)].to_numpy(float)).all(axis=1)].reset_index(
        drop=True
    )


def finite_or_nan(values):
    return np.where(np.isfinite(values), values, np.nan)


def complete(data_dir, dataset):
    """Read the stored rows whose features are all finite."""
    return finite_rows(table(data_dir, dataset.table), dataset.features)


def read_labelled_rows(data_dir, dataset):
    """Read the stored rows whose features and label are all finite."""
    return finite_rows(complete(data_dir, dataset), [LABEL])


def column_std(values, **kwargs):
    return np.where(np.ptp(values, axis=0) > 0, values.std(axis=0, **kwargs), 0)


class ReferenceLinearModel(NamedTuple):
    features: list
    coefficients: np.ndarray
    intercept: float

    def predict(self, pdf):
        return (
            finite_or_nan(pdf[self.features].to_numpy(float)) @ self.coefficients
            + self.intercept
        )

    def r2(self, pdf):
        return r2(pdf[LABEL], self.predict(pdf))


def r2(actual, predicted):
    actual = np.asarray(actual)
    return (
        1 - np.mean((actual - predicted) ** 2) / actual.var()
        if np.ptp(actual)
        else np.nan
    )


def fit(pdf, features, reg_strength, l1_ratio=0.0, weights=None):
    """Fit penalised least squares directly on the rows.

    Ridge is solved as an augmented least-squares problem. With an L1 penalty, the production solver is used
    and its solution is verified against the KKT optimality conditions.
    """
    x = pdf[list(features)].to_numpy(float)
    y = pdf[LABEL].to_numpy(float)
    weights = (
        np.full(len(y), 1 / len(y))
        if weights is None
        else np.asarray(weights) / np.sum(weights)
    )
    x_mean = weights @ x
    y_mean = weights @ y
    non_constant = np.ptp(x, axis=0) > 0
    # A second pass corrects rounding error in large means, which would otherwise propagate to the intercept.
    x_mean += weights @ (x - x_mean)
    coefficients = np.zeros(len(features))
    if np.ptp(y) and non_constant.any():
        x_std = np.sqrt(weights @ (x - x_mean) ** 2)[non_constant]
        y_std = np.sqrt(weights @ (y - y_mean) ** 2)
        z = (x - x_mean)[:, non_constant] / x_std * np.sqrt(weights)[:, None]
        target = (y - y_mean) * np.sqrt(weights)
        l1 = reg_strength * l1_ratio
        l2 = reg_strength * (1 - l1_ratio) / y_std
        if l1:
            beta = minimize_elastic_net(z.T @ z, z.T @ target, l1, l2)
            neg_gradient = z.T @ (target - z @ beta) - l2 * beta
            assert np.all(
                np.where(
                    beta == 0,
                    np.abs(neg_gradient) - l1,
                    np.abs(neg_gradient - l1 * np.sign(beta)),
                )
                < 1e-9
            )
        else:
            ridge_rows = np.eye(non_constant.sum()) * np.sqrt(l2)
            beta = np.linalg.lstsq(
                np.vstack([z, ridge_rows]),
                np.append(target, np.zeros(non_constant.sum())),
            )[0]
        coefficients[non_constant] = beta / x_std
    return ReferenceLinearModel(
        list(features), coefficients, y_mean - coefficients @ x_mean
    )


def fold_scores(pdf, features, reg_strength, l1_ratio=0.0):
    folds = pdf["sample_id"] % 5
    return [
        fit(pdf[folds != k], features, reg_strength, l1_ratio).r2(pdf[folds == k])
        for k in sorted(set(folds))
    ]


def tune(pdf, features, strengths):
    """Run a grid search and return the best regularisation strength, L1 ratio and mean cross-validated R²."""
    grid = [
        (reg_strength, l1_ratio)
        for reg_strength in strengths
        for l1_ratio in (0.0, 0.5, 1.0)
    ]
    scores = [np.mean(fold_scores(pdf, features, *params)) for params in grid]
    return *grid[np.argmax(scores)], max(scores)


def huber_objective(x, y, coefficients, intercept, sigma, reg_strength=0.001):
    scaled_residuals = np.abs(y - x @ coefficients - intercept) / sigma
    loss = np.where(
        scaled_residuals <= 1.35, scaled_residuals**2, 2.7 * scaled_residuals - 1.35**2
    )
    return (
        np.mean(sigma + sigma * loss) / 2
        + reg_strength * np.sum((coefficients * column_std(x, ddof=1)) ** 2) / 2
    )


def huber_minimum(x, y, reg_strength=0.001):
    return huber_objective(x, y, *huber_fit(x, y, reg_strength), reg_strength)


def huber_fit(x, y, reg_strength):
    """Fit a Huber regression by iteratively reweighted least squares and return coefficients, intercept and sigma."""
    scale = np.where(np.ptp(x, axis=0) > 0, x.std(axis=0, ddof=1), np.inf)
    design = np.column_stack([(x - x.mean(axis=0)) / scale, np.ones(len(y))])
    ridge = np.diag([reg_strength] * x.shape[1] + [0]) * len(y)
    weights = np.ones(len(y))
    sigma = y.std()
    for _ in range(300):
        beta = np.linalg.solve(
            design.T * weights @ design + sigma * ridge, design.T @ (weights * y)
        )
        residuals = np.abs(y - design @ beta)
        sigma = np.sqrt(np.mean(np.minimum(residuals, 1.35 * sigma) ** 2))
        weights = 1.35 * sigma / np.maximum(residuals, 1.35 * sigma)
    return beta[:-1] / scale, beta[-1] - x.mean(axis=0) @ (beta[:-1] / scale), sigma


class ReferencePCA(NamedTuple):
    features: list
    mean: np.ndarray
    std: np.ndarray
    loadings: np.ndarray
    eigenvalues: np.ndarray

    def z_scores(self, pdf):
        values = finite_or_nan(pdf[self.features].to_numpy(float))
        return (values - self.mean) / np.where(self.std > 0, self.std, np.inf)

    def scores(self, pdf):
        return self.z_scores(pdf) @ self.loadings.T

    def with_scores(self, pdf):
        return pdf.assign(
            **{f"pc{i}": scores for i, scores in enumerate(self.scores(pdf).T)}
        )


def pca(pdf, features, count=5):
    """Compute principal components by singular value decomposition of the full z-score matrix."""
    x = pdf[features].to_numpy(float)
    scaler = ReferencePCA(features, x.mean(axis=0), column_std(x, ddof=1), None, None)
    _, singular_values, vectors = np.linalg.svd(
        scaler.z_scores(pdf), full_matrices=False
    )
    loadings = np.array(
        [
            vector * np.sign(vector[np.abs(vector).argmax()])
            for vector in vectors[:count]
        ]
    )
    return scaler._replace(
        loadings=loadings, eigenvalues=singular_values**2 / (len(x) - 1)
    )


def ranks(values, decimals=9):
    magnitudes = [
        -1 if math.isnan(value) else round(abs(value), decimals) for value in values
    ]
    order = sorted(range(len(magnitudes)), key=lambda i: -magnitudes[i])
    return [order.index(i) + 1 for i in range(len(magnitudes))]


def loading_table(model):
    ratios = model.eigenvalues[: len(model.loadings)] / model.eigenvalues.sum()
    feature_stats = {
        "feature": model.features,
        "feature_mean": model.mean,
        "feature_stddev": model.std,
    }
    return pd.concat(
        pd.DataFrame(
            {
                "component": i,
                "loading": loadings,
                "rank": ranks(loadings),
                "explained_ratio": ratios[i],
                **feature_stats,
            }
        )
        for i, loadings in enumerate(model.loadings)
    ).assign(total_explained=ratios.sum())


def split_line(text):
    """Split a CSV line into fields, one character at a time. Return None if the quoting is malformed."""
    fields, pos = [], 0
    while True:
        field = []
        if text[pos : pos + 1] == '"':
            pos += 1
            while text[pos : pos + 1] != '"' or text[pos : pos + 2] == '""':
                if pos >= len(text):
                    return None
                field.append(text[pos])
                pos += 2 if text[pos] == '"' else 1
            pos += 1
        else:
            while text[pos : pos + 1] not in ("", ",", '"'):
                field.append(text[pos])
                pos += 1
        fields.append("".join(field))
        if pos == len(text):
            return fields
        if text[pos] != ",":
            return None
        pos += 1


def parse_value(field, data_type):
    """Parse a field as ``data_type``. Return None if it is missing or invalid for that type."""
    if field in NULL_TOKENS or data_type == "string":
        return None if field in NULL_TOKENS else field
    if data_type == "double":
        is_number = re.fullmatch(
            r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", field.strip(" "), re.ASCII
        )
        return float(field) if is_number and math.isfinite(float(field)) else None
    limit = {"int": 2**31, "bigint": 2**63}[data_type]
    is_integer = re.fullmatch(r"[+-]?\d+", field.strip(" "), re.ASCII)
    return int(field) if is_integer and -limit <= int(field) < limit else None


def classify_line(raw_line, layout):
    """Validate a CSV line and return its status, rejection reason, invalid column, raw fields and parsed values."""
    text = raw_line.removeprefix("\N{BYTE ORDER MARK}").removesuffix("\r")
    fields = split_line(text)
    names = layout.schema.names
    if not text:
        return "blank", None, None, None, None
    if text.split(",")[0] in (names[0], f'"{names[0]}"'):
        return "header", None, None, fields, None
    if fields is None or len(fields) != len(names):
        return "rejected", "bad_shape", None, None, None
    values = [
        parse_value(field, data_type) for field, data_type in zip(fields, layout.types)
    ]
    if layout.key and values[names.index(layout.key)] is None:
        return "rejected", "bad_id", layout.key, fields, None
    for name, field, value in zip(names, fields, values):
        if value is None and field not in NULL_TOKENS:
            return "rejected", "bad_number", name, fields, None
    return "loaded", None, None, fields, values


@cache
def classified_lines(data_dir, dataset):
    lines = table(data_dir, dataset.lines_table)
    results = [
        classify_line(raw_line, dataset.layout) for raw_line in lines["raw_line"]
    ]
    return lines.join(
        pd.DataFrame(
            results, columns=["status", "reason", "bad_column", "fields", "values"]
        )
    )


def read_ingested_rows(data_dir, dataset):
    """Return the typed rows parsed from valid lines, with their source metadata."""
    lines = (
        classified_lines(data_dir, dataset).query("status == 'loaded'").reset_index()
    )
    return pd.DataFrame(
        lines["values"].tolist(), columns=dataset.layout.schema.names
    ).join(lines)


@cache
def tune_delivery(data_dir, dataset, strengths):
    """Return the ingested rows with finite features and label, followed by the results of :func:`tune` on them."""
    pdf = finite_rows(read_ingested_rows(data_dir, dataset), [*dataset.features, LABEL])
    return pdf, *tune(pdf, dataset.features, strengths)
