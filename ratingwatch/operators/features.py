"""Item features from the movie catalogue: genre multi-hot vectors and their PCA.

The genre vocabulary is a one-row aggregate bounded by the number of
distinct genre names.  PCA uses MLlib: the covariance is a distributed
tree aggregation and only the genres x genres matrix reaches the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import PCA, StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingwatch.operators.profiles import genre_entries


def genre_vocabulary(movies: DataFrame) -> DataFrame:
    """One row: the distinct genre entries sorted by code point."""
    return genre_entries(movies).agg(F.sort_array(F.collect_set("genre")).alias("vocabulary"))


def genre_list(col: str = "genres") -> F.Column:
    """The distinct '|'-separated entries of a genres value; empty for null."""
    return F.when(F.col(col).isNotNull(), F.array_distinct(F.split(F.col(col), r"\|", -1))) \
        .otherwise(F.array().cast("array<string>"))


def genre_multi_hot(movies: DataFrame) -> DataFrame:
    """movieId, genre_flags (0/1 per vocabulary entry) and the vocabulary itself."""
    vocab = genre_vocabulary(movies)
    flags = F.transform("vocabulary", lambda g: F.when(F.array_contains("_g", g), 1).otherwise(0))
    return (movies.select("movieId", genre_list().alias("_g")).crossJoin(vocab)
            .select("movieId", flags.alias("genre_flags"), "vocabulary"))


def _fit(movies: DataFrame, k: int):
    """Centred genre vectors, the fitted PCA model and the sign of each component."""
    hot = genre_multi_hot(movies).select(
        "movieId", array_to_vector(F.col("genre_flags").cast("array<double>")).alias("x"))
    first = hot.select("x").first()
    kk = min(k, len(first[0]) if first else 0)
    if kk == 0:
        return None, None, []
    centred = StandardScaler(withMean=True, withStd=False, inputCol="x", outputCol="xc").fit(hot) \
        .transform(hot)
    model = PCA(k=kk, inputCol="xc", outputCol="p").fit(centred)
    pc = model.pc.toArray()
    signs = [1.0 if pc[int(np.argmax(np.abs(pc[:, j]))), j] > 0 else -1.0 for j in range(kk)]
    return centred, model, signs


def genre_pca(movies: DataFrame, k: int = 10) -> DataFrame:
    """Project centred genre vectors on the top min(k, genres) principal components.

    Each component's entry of largest magnitude is made positive, so the
    result does not depend on the eigen-solver's sign choice.
    """
    centred, model, signs = _fit(movies, k)
    if model is None:
        return movies.select("movieId", "title", "genres",
                             F.array().cast("array<double>").alias("pca_features"))
    sign_arr = F.array(*[F.lit(s) for s in signs])
    projected = model.transform(centred).select(
        "movieId", F.transform(vector_to_array("p"), lambda v, i: v * F.element_at(sign_arr, i + 1))
        .alias("pca_features"))
    return movies.select("movieId", "title", "genres").join(projected, "movieId")


def genre_components(movies: DataFrame, k: int = 10) -> np.ndarray:
    """The sign-normalised components as a genres x k array (for checks and reports)."""
    _, model, signs = _fit(movies, k)
    if model is None:
        return np.zeros((0, 0))
    return np.array(model.pc.toArray()) * np.array(signs)
