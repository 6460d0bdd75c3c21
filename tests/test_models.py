"""Movie recommendations on small made-up ratings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from fieldwork.plans.models import _block_scorer, best_unrated, recommend_movies

LARGE = 5_000_000_000  # ids beyond 32 bits


def test_every_user_gets_ten_unrated_movies_where_they_exist(spark):
    movies = [(LARGE + m, f"Movie {m}", "Drama") for m in range(40)]
    # User 0 rated 35 of 40 movies, the others a few each.
    rated = [(LARGE, LARGE + m, 1 + m % 5, 1) for m in range(35)]
    rated += [(LARGE + u, LARGE + (u * 3 + i) % 40, 1 + (u + i) % 5, 1) for u in range(1, 30) for i in range(5)]
    recs = recommend_movies(
        spark.createDataFrame(rated, "user_id bigint, movie_id bigint, rating int, rated_at bigint"),
        spark.createDataFrame(movies, "movie_id bigint, title string, genres string")).collect()
    known = {m for _, m, _, _ in rated}
    seen = {(u, m) for u, m, _, _ in rated}
    got = {}
    for r in recs:
        assert (r.user_id, r.movie_id) not in seen
        got.setdefault(r.user_id, []).append((r.rank, -r.score, r.movie_id))
    for user in {u for u, *_ in rated}:
        unrated = len(known) - sum(u == user for u, _ in seen)
        picks = sorted(got[user])
        assert len(picks) == min(10, unrated) and [p[1] for p in picks] == sorted(p[1] for p in picks)


@pytest.mark.parametrize("users_per_block, movies_per_block", [(16, 32), (1024, 4096)])
def test_blocks_equal_full_scoring(spark, users_per_block, movies_per_block):
    random = np.random.default_rng(3)
    tastes, traits = random.integers(0, 4, (61, 3)), random.integers(0, 4, (150, 3))  # small whole numbers: many ties
    seen = {(u, int(m)) for u in range(60) for m in random.choice(150, 20, replace=False)}
    seen |= {(60, m) for m in range(145)}  # five are left
    expected = []
    for u, taste in enumerate(tastes):
        best = sorted((-float(taste @ trait), m) for m, trait in enumerate(traits) if (u, m) not in seen)[:10]
        expected += [(u, m, -score, rank) for rank, (score, m) in enumerate(best, start=1)]
    users, movies = (spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(vectors)],
                                           "id int, features array<float>") for vectors in (tastes, traits))
    got = best_unrated(users, movies, spark.createDataFrame(sorted(seen), "user int, movie int"), 10,
                       users_per_block, movies_per_block).collect()
    assert sorted(map(tuple, got)) == sorted(expected) and sum(u == 60 for u, *_ in got) == 5


@pytest.mark.parametrize("users_at_once, movies_at_once", [(16, 8), (16, 32), (1024, 4096)])
def test_a_large_block_is_scored_in_pieces(users_at_once, movies_at_once):
    random = np.random.default_rng(5)
    tastes, traits = random.integers(0, 4, (50, 3)), random.integers(0, 4, (150, 3))  # small whole numbers: many ties
    users, movies = random.permutation(50) + 100, random.permutation(150) + 7000
    seen = {(int(u), int(m)) for u in users[:49] for m in random.choice(movies, 20, replace=False)}
    seen |= {(int(users[49]), int(m)) for m in movies[:145]}  # five are left
    block = pa.table({"user_ids": [users.tolist()], "user_features": [tastes.flatten().astype("float32").tolist()],
                      "movie_ids": [movies.tolist()], "movie_features": [traits.flatten().astype("float32").tolist()],
                      "rated": pa.array([[(u << 32) + m for u, m in seen]], pa.list_(pa.int64()))})
    got = _block_scorer(10, users_at_once, movies_at_once)(block).to_pylist()
    expected = []
    for user, taste in zip(users.tolist(), tastes):
        best = sorted((-float(taste @ trait), m) for m, trait in zip(movies.tolist(), traits) if (user, m) not in seen)
        expected += [(user, m, -score) for score, m in best[:10]]
    assert sorted(tuple(row.values()) for row in got) == sorted(expected)
