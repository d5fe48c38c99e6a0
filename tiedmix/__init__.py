"""Soft clustering of numeric vector tables on Spark: Gaussian mixtures with one shared
covariance fitted by expectation-maximisation, k-means starting models, and the table
operators around them (point checks, matrix assembly, model tables, text loading, streams)."""

__version__ = "0.2.0"

from tiedmix.model import MixtureModel, ModelError, SingularCovarianceError
from tiedmix.session import build_session, shared_dir

__all__ = ["MixtureModel", "ModelError", "SingularCovarianceError", "build_session", "shared_dir"]
