"""Reports, samples and learned jobs: small inputs with results worked out by
brute force, and the laws of results that chance or learning decides."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from sparkrecipes.operators import changes, events, groups, overlap, returns, sampling
from sparkrecipes.plans import accounts, discovery, reports
from sparkrecipes.plans.accounts import CUT_OFF
from sparkrecipes.session import work_folder
from sparkrecipes.streaming.sessions import append_closed_sessions
from tests.conftest import duck_for
from tests.helpers import rows

HOUR = 3_600_000


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def _random_plays(seed, n=300):
    r = random.Random(seed)
    return [(r.choice("uvw"), r.choice("ab"), r.choice([None, *range(0, 60)])) for _ in range(n)]


@pytest.mark.parametrize("slice_ms", [1, 7, 1000])
def test_latest_before_and_next_cross_slices(spark, slice_ms):
    schema = "user string, track string, timestamp bigint"
    saves, plays = _random_plays(1), _random_plays(2, 40) + [("u", None, 3), (None, "a", 4)]
    found = events.latest_before(
        spark.createDataFrame(saves, schema), spark.createDataFrame(plays, schema), ["user", "track"], "timestamp", "last", slice_ms
    )
    earlier = lambda s: [p[2] for p in plays if p[:2] == s[:2] and p[2] is not None and p[2] <= s[2]]
    want = [(*s, max(earlier(s), default=None)) for s in saves if s[2] is not None]
    assert Counter(map(tuple, found.collect())) == Counter(want)

    distinct = sorted({p for p in saves if p[2] is not None}, key=lambda p: (p[0], p[2], p[1]))
    after = events.with_next(spark.createDataFrame(distinct, schema), "user", ["timestamp", "track"], "next", slice_ms)
    want = {a: (b[2], b[1]) if b and b[0] == a[0] else None for a, b in zip(distinct, [*distinct[1:], None])}
    assert {tuple(r)[:3]: r["next"] and tuple(r["next"]) for r in after.collect()} == want


def test_peak_at_slice_edges_and_midnight(spark):
    day = 24 * HOUR
    held = [(0, 10), (10, 20), (10, 10), (5, 9), (day - 1, day), (day, day + 5), (day, 3 * day)]
    for slice_ms in (1, 10, HOUR):
        found = events.peak_per_day(spark.createDataFrame(held, "start bigint, end bigint"), slice_ms=slice_ms)
        assert rows(found) == [(0, 3, 10), (1, 3, day), (2, 1, 2 * day), (3, 1, 3 * day)]


def test_recommendations_do_not_depend_on_depth_or_split(spark):
    r = random.Random(3)
    saves = [(f"u{r.randrange(40)}", f"t{int(r.random() ** 2 * 60)}") for _ in range(400)] + [(None, "t1"), ("u1", None)]
    df = spark.createDataFrame(saves, "user string, track string")
    users = defaultdict(set)
    for u, t in saves:
        if u and t:
            users[t].add(u)
    want = []
    for u in sorted({u for u, _ in saves if u}):
        has = [t for t in users if u in users[t]]
        score = {t: max(len(users[t] & users[h]) / len(users[t] | users[h]) for h in has) for t in users if t not in has}
        best = sorted((-s, t) for t, s in score.items() if s > 0)[:10]
        want += [(u, i + 1, t, round(-s, 6)) for i, (s, t) in enumerate(best)]
    for depth, most in [(1, 3), (50, 10_000)]:
        assert rows(overlap.recommend_by_overlap(df, "user", "track", 10, depth, most)) == sorted(want, key=lambda w: tuple(map(str, w)))


def test_changes_turn_the_old_table_into_the_new(spark):
    old = [("a", 1), ("a", 1), ("b", None), (None, None), ("c", 3)]
    new = [("a", 1), ("b", None), ("b", None), (None, None), ("d", 4)]
    df = lambda r: spark.createDataFrame(r, "k string, v int")
    found = {tuple(r)[:2]: tuple(r)[2:] for r in changes.table_changes(df(old), df(new)).collect()}
    assert found == {("a", 1): (2, 1), ("b", None): (1, 2), ("c", 3): (1, 0), ("d", 4): (0, 1)}
    assert changes.table_changes(df(old), df(old)).isEmpty()


def test_rollup_levels_add_up_and_estimate_listeners(spark, folder):
    found = reports.plays_rollup(spark, folder).toPandas()
    assert found.groupby("level").plays.sum().nunique() == 1
    exact = duck_for(folder).execute("""
        WITH a AS (SELECT DISTINCT track.id AS track, track.artist.id AS artist_id FROM track_meta
                   WHERE track.id IS NOT NULL AND track.artist.id IS NOT NULL),
        p AS (SELECT *, date_trunc('week', make_timestamp(timestamp * 1000)) AS week FROM plays JOIN a USING (track)
              WHERE timestamp IS NOT NULL)
        SELECT CASE grouping(artist_id, track, week) WHEN 0 THEN 'week' WHEN 1 THEN 'track' WHEN 3 THEN 'artist' ELSE 'all' END AS level,
               artist_id, track, strftime(week, '%Y-%m-%d') AS week, count(*) AS n, count(DISTINCT "user") AS users
        FROM p GROUP BY ROLLUP (artist_id, track, week)""").df()
    found["week"] = found.week.map(lambda d: None if d is None else str(d))
    keys = ["level", "artist_id", "track", "week"]
    both = found.fillna({k: "-" for k in keys}).merge(exact.fillna({k: "-" for k in keys}), on=keys)
    assert len(both) == len(found) == len(exact) and (both.plays == both.n).all()
    off = (both.listeners / both.users - 1).abs()
    assert off.max() <= 0.1 and (off <= 0.05).groupby(both.level).mean().min() >= 0.95


def test_weighted_samples_follow_the_weights(spark):
    """In 3000 groups, "heavy" stands for 3 rows of weight 1 and "light" for one
    of weight 2, so the first draw is heavy in 3 of 5 groups."""
    plays = [(g, name, w, n) for g in range(3000) for name, w, n in (("heavy", 1.0, 3), ("light", 2.0, 1))]
    df = spark.createDataFrame(plays, "g int, name string, weight double, copies bigint")
    drawn = sampling.weighted_sample(df, "g", "weight", "copies", 3, seed=5).toPandas()
    assert (drawn.groupby("g").draw.apply(sorted).map(tuple) == (1, 2, 3)).all()
    assert abs((drawn[drawn.draw == 1].name == "heavy").mean() - 0.6) < 0.04
    # Two draws without the light row: 3/5 * 2/4.
    second = drawn[(drawn.draw <= 2) & (drawn.name == "heavy")].groupby("g").size()
    assert abs((second == 2).sum() / 3000 - 0.3) < 0.04
    assert rows(sampling.weighted_sample(df.orderBy("name"), "g", "weight", "copies", 3, seed=5)) == rows(
        sampling.weighted_sample(df.repartition(5), "g", "weight", "copies", 3, seed=5)
    )


def test_samples_hold_real_plays_once_per_copy(spark, folder):
    drawn = Counter(tuple(r)[2:] for r in reports.sample_plays_per_artist(spark, folder, size=1).collect())
    plays = Counter(duck_for(folder).execute('SELECT "user", track, timestamp FROM plays').fetchall())
    assert drawn and not set(drawn) - set(plays)


def test_sound_groups_are_close_to_the_best_and_place_new_tracks(spark, folder, work):
    found = discovery.sound_groups(spark, folder, model=work).toPandas().set_index("track").sound_group
    vectors = dict(duck_for(folder).execute("SELECT track, any_value(vec) FROM track_vectors WHERE vec IS NOT NULL GROUP BY 1").fetchall())
    x = np.array([vectors[t] for t in found.index])

    def total(group):
        return sum(((x[group == g] - x[group == g].mean(0)) ** 2).sum() for g in set(group))

    rng, best = np.random.default_rng(1), np.inf
    for _ in range(5):
        centres = x[rng.choice(len(x), 40, replace=False)]
        for _ in range(30):
            near = ((x**2).sum(1)[:, None] - 2 * x @ centres.T + (centres**2).sum(1)).argmin(1)
            centres = np.array([x[near == g].mean(0) if (near == g).any() else centres[g] for g in range(40)])
        best = min(best, total(near))
    assert total(found.values) <= 1.1 * best
    again = groups.place_in_groups(spark.createDataFrame([("new", x[0].tolist())], "track string, vec array<double>"), "vec", work)
    assert again.first()["group"] == found.iloc[0]


def test_erased_tables_have_nothing_more_to_erase(spark, folder, work):
    first = accounts.erase_closed_accounts(spark, folder, work)
    assert first.where("removed > 0").count() > 0
    spark.read.parquet(f"{folder}/user_meta.parquet").write.parquet(f"{work}/user_meta.parquet")
    again = accounts.erase_closed_accounts(spark, work)
    assert rows(again) == [(r["table_name"], r["kept"], 0, 0) for r in first.orderBy("table_name").collect()]


def test_chances_of_return_rank_and_fit(spark, folder):
    chance = dict(map(tuple, accounts.predict_returning_listeners(spark, folder).collect()))
    plays = duck_for(folder).execute(f"""
        SELECT "user", count(*) FILTER (timestamp < {CUT_OFF}) AS n,
               count(*) FILTER (timestamp BETWEEN {CUT_OFF} AND {CUT_OFF} + 604799999) > 0 FROM plays GROUP BY 1 HAVING n > 0""").fetchall()
    assert set(chance) == {p[0] for p in plays}
    came = np.array([p[2] for p in plays])

    def ranked(x):
        back, away = np.array(x)[came][:, None], np.array(x)[~came]
        return ((back > away) + 0.5 * (back == away)).mean()

    chances = [chance[p[0]] for p in plays]
    assert ranked(chances) >= ranked([p[1] for p in plays]) - 0.01
    assert ((np.array(chances) - came) ** 2).mean() <= 1.02 * came.mean() * (1 - came.mean())


def test_too_short_a_history_is_an_error(spark, work):
    with pytest.raises(ValueError, match="too short"):
        returns.learn_returns(spark.createDataFrame([("u", 5)], "user string, at bigint"), "user", "at", 10, work)


def test_closed_sessions_appear_once_over_restarts(spark, work):
    """Plays made up for the test: the second delivery is late for an open
    session, and only the last one is late enough to close it."""
    deliveries = [
        [("u", "a", 0), ("u", "b", HOUR - 1), ("v", "a", 5)],
        [("u", "c", 2 * HOUR - 2), ("v", "a", HOUR + 5)],
        [("w", "a", 4 * HOUR - 3)],
        [("w", "a", 4 * HOUR - 2)],
    ]
    seen = []
    for plays in deliveries:
        spark.createDataFrame(plays, "user string, track string, timestamp bigint").write.mode("append").parquet(f"{work}/in")
        table = append_closed_sessions(spark, f"{work}/in", f"{work}/out", f"{work}/state", delay_ms=HOUR)
        seen.append(sorted(map(tuple, table.collect())))
    v = [("v", 5, 0, 1), ("v", HOUR + 5, 0, 1)]
    assert seen == [[], [], v, [("u", 0, 2 * HOUR - 2, 3), *v]]


def test_recommendations_pair_numbers_instead_of_names(spark, monkeypatch):
    paired = []
    pairs = overlap.overlapping_items

    def watched(saved, *rest):
        paired.append(dict(saved.dtypes)["track"])
        return pairs(saved, *rest)

    monkeypatch.setattr(overlap, "overlapping_items", watched)
    saves = spark.createDataFrame([("u", "b"), ("u", "a"), ("v", "b"), ("v", "d"), ("v", "c")], "user string, track string")
    found = overlap.recommend_by_overlap(saves, "user", "track", 1).collect()
    assert sorted(map(tuple, found)) == [("u", 1, "c", 0.5), ("v", 1, "a", 0.5)]
    assert paired == ["bigint"]


def test_followed_by_moves_events_to_their_slices_once(spark):
    plays = spark.createDataFrame([("u", "a", 5), ("u", "b", 9)], "user string, track string, timestamp bigint")
    saves = spark.createDataFrame([("u", "b", 10)], plays.schema)
    found = events.followed_by(plays.where("user is not null"), saves.where("user is not null"))
    assert [tuple(r) for r in found.collect()] == [("u", "b", 9, 10)]
    assert "ReusedExchange" in found._jdf.queryExecution().executedPlan().toString()


def test_repeated_events_count_once_as_next(spark):
    log = spark.createDataFrame([("u", "a", 5), ("u", "a", 5), ("u", "b", 9), (None, "c", 9)], "user string, track string, timestamp bigint")
    found = events.with_next(log, "user", ["timestamp", "track"], distinct=True).select("track", "next.track").collect()
    assert sorted(map(tuple, found)) == [("a", "b"), ("b", None)]
