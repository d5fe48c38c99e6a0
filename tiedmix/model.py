"""Gaussian mixture model with one covariance matrix shared by all components.

The model is small (k weights, k x d means, d x d covariance) and lives on the Spark driver.
Executors receive it as a plain dict (``spec``) holding the inverse Cholesky factor, so the
covariance is factorised once per iteration instead of once per row.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tiedmix.functions import kernels

# A covariance is treated as singular when its smallest eigenvalue is at most this share of its largest.
SINGULAR_RATIO = 1e-14

# Model columns as stored in model tables.
MODEL_COLUMNS = ("weight_vector", "mean_matrix", "covariance_matrix")


class ModelError(ValueError):
    """A stored or given model fails validation."""


class SingularCovarianceError(ValueError):
    """The shared covariance is not positive definite."""


def is_singular(cov: np.ndarray) -> bool:
    eig = np.linalg.eigvalsh(0.5 * (cov + cov.T))
    return bool(eig.max() <= 0 or eig.min() <= SINGULAR_RATIO * eig.max())


@dataclass(frozen=True)
class MixtureModel:
    """Weights (k,), means (k, d) and one shared covariance (d, d)."""

    weights: np.ndarray
    means: np.ndarray
    covariance: np.ndarray

    @property
    def k(self) -> int:
        return int(self.weights.shape[0])

    @property
    def d(self) -> int:
        return int(self.covariance.shape[0])

    @classmethod
    def from_values(cls, weight_vector, mean_matrix, covariance_matrix, dim: int | None = None) -> MixtureModel:
        """Build a model from stored values, raising ``ModelError`` naming the first problem.

        Weights must be non-negative and sum to 1 within 1e-6; the means must be k rows of the
        covariance's size; the covariance must be symmetric positive definite.
        """
        if dim is None and covariance_matrix is not None:
            dim = len(covariance_matrix)
        status = kernels.model_status(weight_vector, mean_matrix, covariance_matrix, dim)
        if status != "ok":
            raise ModelError(f"invalid model: {status}")
        return cls(
            np.asarray(weight_vector, dtype=float),
            np.asarray(mean_matrix, dtype=float).reshape(len(weight_vector), dim),
            np.asarray(covariance_matrix, dtype=float).reshape(dim, dim),
        )

    @classmethod
    def from_row(cls, row, dim: int | None = None) -> MixtureModel:
        return cls.from_values(row["weight_vector"], row["mean_matrix"], row["covariance_matrix"], dim)

    def spec(self) -> dict:
        """Executor-side form: weights, means and the inverse Cholesky factor of the covariance."""
        if is_singular(self.covariance):
            raise SingularCovarianceError("covariance is singular or not positive definite")
        L = np.linalg.cholesky(0.5 * (self.covariance + self.covariance.T))
        W = np.linalg.solve(L, np.eye(self.d))
        with np.errstate(divide="ignore"):
            logw = np.log(self.weights)
        return {
            "k": self.k,
            "d": self.d,
            "w": self.weights.astype(float),
            "logw": logw,
            "means": self.means.astype(float),
            "W": W,
            "logdet": float(2.0 * np.log(np.diag(L)).sum()),
        }

    def as_dict(self) -> dict:
        return {
            "weight_vector": [float(v) for v in self.weights],
            "mean_matrix": [[float(v) for v in row] for row in self.means],
            "covariance_matrix": [[float(v) for v in row] for row in self.covariance],
        }


def uniform_start(means: np.ndarray, scale: float = 1.0) -> MixtureModel:
    """Weights 1/k, the given means and ``scale`` times the identity covariance."""
    means = np.asarray(means, dtype=float)
    k, d = means.shape
    return MixtureModel(np.full(k, 1.0 / k), means, scale * np.eye(d))
