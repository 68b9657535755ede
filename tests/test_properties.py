"""Properties that must hold for any input, checked on generated samples."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from ratingwatch import schemas
from ratingwatch.operators import drift, ordering

HALF_STEPS = [x / 2 for x in range(1, 11)]
samples = st.lists(st.sampled_from(HALF_STEPS), min_size=1, max_size=40)


def brute_ks(a, b):
    values = sorted(set(a) | set(b))
    fa = np.array([sum(x <= v for x in a) / len(a) for v in values])
    fb = np.array([sum(x <= v for x in b) / len(b) for v in values])
    return float(np.max(np.abs(fa - fb)))


@settings(max_examples=15, deadline=None)
@given(a=samples, b=samples)
def test_ks_matches_brute_force_and_is_symmetric(spark, a, b):
    da = spark.createDataFrame([(x,) for x in a], "rating double")
    db = spark.createDataFrame([(x,) for x in b], "rating double")
    one = drift.ks_two_sample(da, db).first()
    two = drift.ks_two_sample(db, da).first()
    assert abs(one.ks_statistic - brute_ks(a, b)) < 1e-12
    assert abs(one.ks_statistic - two.ks_statistic) < 1e-12
    assert 0.0 <= one.ks_statistic <= 1.0 and 0.0 <= one.p_value <= 1.0
    same = drift.ks_two_sample(da, da).first()
    assert same.ks_statistic == 0.0


@settings(max_examples=10, deadline=None)
@given(rows=st.lists(st.tuples(st.integers(0, 5), st.integers(0, 5), st.sampled_from(HALF_STEPS + [None]),
                               st.one_of(st.none(), st.integers(0, 20))), min_size=0, max_size=60),
       ratio=st.sampled_from([0.5, 0.7, 0.9]))
def test_split_is_disjoint_complete_and_ordered(spark, rows, ratio):
    df = spark.createDataFrame(rows, schemas.RAW_RATINGS)
    out = ordering.temporal_split(df, ratio).collect()
    kept = [r for r in rows if r[3] is not None]
    assert len(out) == len(kept)
    train = [r for r in out if r.data_split == "train"]
    assert len(train) == int(np.floor(ratio * len(kept)))

    def key(r):
        return (r.timestamp, -1 if r.userId is None else r.userId, -1 if r.movieId is None else r.movieId,
                -1.0 if r.rating is None else r.rating)
    test = [r for r in out if r.data_split == "test"]
    if train and test:
        assert max(key(r) for r in train) <= min(key(r) for r in test)


@settings(max_examples=3, deadline=None)
@given(a=st.lists(st.floats(-5, 5, allow_nan=False, width=32), min_size=1, max_size=60),
       b=st.lists(st.floats(-5, 5, allow_nan=False, width=32), min_size=1, max_size=60))
def test_spread_statistics_equal_single_task_form(spark, a, b):
    da = spark.createDataFrame([(float(x), i % 3) for i, x in enumerate(a)], "rating double, g int")
    db = spark.createDataFrame([(float(x), i % 3) for i, x in enumerate(b)], "rating double, g int")
    for by in ([], ["g"]):
        hist = drift.value_histogram(da, db, "rating", by)
        one = sorted(drift.histogram_statistics(hist, by).collect())
        many = sorted(drift.spread_histogram_statistics(hist, by, num_partitions=5).collect())
        assert len(one) == len(many)
        for x, y in zip(one, many):
            for u, v in zip(x, y):
                assert (u is None and v is None) or abs(u - v) <= 1e-9 * max(1.0, abs(u))
    assert abs(drift.ks_two_sample(da, db, spread=True).first().ks_statistic - brute_ks(a, b)) < 1e-12


def test_drift_does_not_depend_on_partitioning(spark, sf001):
    ratings = spark.read.parquet(f"{sf001}/ratings.parquet").filter("data_split = 'train'")
    buffer = spark.read.parquet(f"{sf001}/ratings_buffer.parquet")
    one = drift.drift_report(ratings.coalesce(1), buffer.coalesce(1), keep_moments=True).first()
    many = drift.drift_report(ratings.repartition(13), buffer.repartition(7), keep_moments=True).first()
    for a, b in zip(one, many):
        assert a == b or abs(a - b) <= 1e-12 * max(1.0, abs(a))


@settings(max_examples=5, deadline=None)
@given(rows=st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 3)), st.integers(0, 3),
                               st.one_of(st.none(), st.sampled_from([0.0, 0.5, 2.7, 5.0, 5.5, float("nan")])),
                               st.one_of(st.none(), st.sampled_from([-5, 0, 10, 4102444799, 4102444800]))),
                     max_size=40))
def test_cleaning_is_idempotent_with_unique_keys(spark, rows):
    from ratingwatch.operators import quality
    df = spark.createDataFrame(rows, schemas.RAW_RATINGS)
    once = quality.clean_ratings(df)
    keys = [(r.userId, r.movieId, r.timestamp) for r in once.collect()]
    assert len(keys) == len(set(keys))
    twice = quality.clean_ratings(once.select(*schemas.RAW_RATINGS.fieldNames()))
    assert sorted(once.collect()) == sorted(twice.collect())
    assert all(0.5 <= r.rating <= 5.0 and 0 <= r.timestamp < 4102444800 for r in once.collect())
