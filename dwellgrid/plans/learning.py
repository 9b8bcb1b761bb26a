"""Learned results: transport mode of trips, and collaborative recommendations.

All models are Spark ML estimators (JVM-side, distributed); features are
DataFrame aggregations over each run's own fixes.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes, RandomForestClassifier
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellgrid.functions.geo import haversine_m
from dwellgrid.operators import places as places_op
from dwellgrid.operators.ranking import rank_in_order
from dwellgrid.operators.tracks import mode_run_fixes
from dwellgrid.plans.analyses import _visits
from dwellgrid.plans.context import Run
from dwellgrid.session import scratch_path

FEATURES = ["n_fixes", "duration_s", "length_m", "mean_mps", "p50_mps", "p90_mps", "max_mps",
            "sd_mps", "straightness", "mean_step_s"]


def run_features(fixes: DataFrame, params) -> DataFrame:
    """Motion features of each labelled run from its own fixes (never its label):
    speed distribution, length, duration, straightness and sampling step."""
    f = mode_run_fixes(fixes, params)
    speed = F.when(F.col("step_s") > 0, F.col("step_m") / F.col("step_s"))
    order = F.struct("ts", "seq")
    runs = f.withColumn("mps", speed).groupBy("user_id", "run").agg(
        F.min_by("seq", order).alias("first_seq"), F.first("mode").alias("mode"),
        F.count(F.lit(1)).alias("n_fixes"),
        (F.unix_seconds(F.max("ts")) - F.unix_seconds(F.min("ts"))).alias("duration_s"),
        F.sum("step_m").alias("length_m"),
        F.percentile_approx("mps", 0.5, 1000).alias("p50_mps"),
        F.percentile_approx("mps", 0.9, 1000).alias("p90_mps"),
        F.max("mps").alias("max_mps"), F.stddev("mps").alias("sd_mps"),
        F.avg(F.when(~F.col("starts"), F.col("step_s"))).alias("mean_step_s"),
        F.min_by(F.struct("lat", "lon"), order).alias("a"), F.max_by(F.struct("lat", "lon"), order).alias("b"))
    return (runs.filter((F.col("n_fixes") >= 5) & (F.col("duration_s") > 0))
            .withColumns({
                "mean_mps": F.col("length_m") / F.col("duration_s"),
                "straightness": F.when(F.col("length_m") > 0,
                                       haversine_m("a.lat", "a.lon", "b.lat", "b.lon") / F.col("length_m"))
                .otherwise(0.0)})
            .drop("a", "b").na.fill(0.0, FEATURES))


def transport_mode_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest over run features; runs whose first_seq is divisible by 5
    are held out and predicted, the model learns from the others."""
    run = Run(spark, data_dir)
    feats = run_features(run.fixes, run.params).checkpoint(eager=True)
    held = F.col("first_seq") % 5 == 0
    train, test = feats.filter(~held), feats.filter(held)
    indexer = StringIndexer(inputCol="mode", outputCol="label_idx").fit(train)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        RandomForestClassifier(labelCol="label_idx", featuresCol="features", numTrees=100, maxDepth=10, seed=7),
        IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels),
    ]).fit(indexer.transform(train))
    return model.transform(test).select("user_id", "first_seq", "mode", "predicted")


def note_clues(notes: DataFrame) -> DataFrame:
    """Add ``clues``: what a note tells about its activity, as distinct strings.

    These are the words of the body, single characters where a script sets no spaces,
    the author, the hour, the weekday, the rating, and the squares around the place in two sizes.
    """
    words = F.regexp_extract_all(F.lower("body"), F.lit(r"([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}]|[\p{L}&&[^\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}]]+)"))
    def square(side: float) -> Column:
        return F.concat_ws(":", F.lit(f"square {side}"), F.floor(F.col("lat") / side), F.floor(F.col("lon") / side))
    here = F.when(F.col("lat").isNotNull() & F.col("lon").isNotNull(), F.array(
        square(0.002), square(0.02), F.concat(F.lit("author "), "user_id", square(0.002))))
    rest = F.array(*[F.concat(F.lit(f"{name} "), value.cast("string")) for name, value in (
        ("author", F.col("user_id")), ("hour", F.hour("noted_at")), ("weekday", F.dayofweek("noted_at")), ("rating", F.col("rating")))])
    clues = F.concat(F.coalesce(words, F.array()), F.coalesce(here, F.array()), F.array_compact(rest))
    return notes.withColumn("clues", F.array_distinct(clues))


def suggested_activities(notes: DataFrame) -> DataFrame:
    """An activity for each untagged note, and for tagged ones held out: note_id, activity, predicted.

    The model learns from the tagged notes whose note_id is not divisible by 5.
    Without any, ``predicted`` is null.
    """
    learn = F.col("activity").isNotNull() & (F.col("note_id") % 5 != 0)
    known = note_clues(notes).select("note_id", "activity", "clues").checkpoint(eager=True)
    train, rest = known.where(learn), known.where(~learn)
    if train.isEmpty():
        return rest.select("note_id", "activity", F.lit(None).cast("string").alias("predicted"))
    labels = StringIndexer(inputCol="activity", outputCol="label").fit(train)
    model = Pipeline(stages=[HashingTF(inputCol="clues", outputCol="features", numFeatures=1 << 16, binary=True),
                             NaiveBayes(smoothing=0.1), IndexToString(inputCol="prediction", outputCol="predicted", labels=labels.labels),
                             ]).fit(labels.transform(train))
    return model.transform(rest).select("note_id", "activity", "predicted")


def fill_missing_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an activity for every untagged note, learned from the tagged ones."""
    return suggested_activities(places_op.clean_notes(Run(spark, data_dir).table("activity_notes")))


def _index(df: DataFrame, cols: list[str], name: str) -> DataFrame:
    """Dense integer ids for the distinct values of `cols` (ALS needs ints),
    from a distributed sort rather than a single-partition window."""
    d = df.select(*cols).distinct().withColumn("_all", F.lit(0))
    ranked = rank_in_order(d, "_all", [F.asc(c) for c in cols], "_r")
    return ranked.select(*cols, (F.col("_r") - 1).cast("int").alias(name))


def top_unseen_candidates(model: ALSModel, seen: DataFrame, side: str, k: int, light: int = 64) -> DataFrame:
    """Scored candidates per row of one side of an ALS model (`side` is "user"
    or "item"), without the pairs already in `seen`, containing that row's k
    best unseen partners exactly.

    Asking the model for k plus the number of pairs a row has already seen
    leaves at least k unseen ones after the anti-join.  Rows are asked in two
    tiers: those with at most `light` seen pairs (the many) ask for k plus the
    largest count among them, the heavy few for k plus the overall largest, so
    one heavy row does not enlarge every other row's request."""
    user, item = model.getUserCol(), model.getItemCol()
    who, what = (user, item) if side == "user" else (item, user)
    recommend = model.recommendForUserSubset if side == "user" else model.recommendForItemSubset
    n_seen = seen.groupBy(who).agg(F.count(F.lit(1)).alias("_n"))
    m = n_seen.agg(F.max(F.when(F.col("_n") <= light, F.col("_n"))).alias("lo"), F.max("_n").alias("hi")).first()
    lo, hi = int(m["lo"] or 0), int(m["hi"] or 0)
    recs = recommend(n_seen.filter(F.col("_n") <= light).select(who), k + lo).unionByName(
        recommend(n_seen.filter(F.col("_n") > light).select(who), k + hi))
    return (recs.select(who, F.explode("recommendations").alias("r"))
            .select(who, F.col(f"r.{what}").alias(what), F.col("r.rating").alias("score"))
            .join(seen.select(who, what), [who, what], "left_anti"))


def recommended_regions(visits: DataFrame, k: int) -> DataFrame:
    """For each user the k regions outside ``visits`` with the highest implicit-feedback
    ALS score: user_id, seed_x, seed_y, score, rec_rank."""
    items, users = _index(visits, ["seed_x", "seed_y"], "item"), _index(visits, ["user_id"], "user")
    data = visits.join(items, ["seed_x", "seed_y"]).join(users, "user_id").select(
        "user", "item", F.col("n_visits").cast("float").alias("rating"))
    model = ALS(implicitPrefs=True, rank=10, maxIter=10, regParam=0.1, alpha=10.0, seed=7,
                userCol="user", itemCol="item", ratingCol="rating", coldStartStrategy="drop").fit(data)
    recs = top_unseen_candidates(model, data.select("user", "item"), "user", k)
    ranked = places_op.top_per_group(recs, "user", [F.desc("score"), F.asc("item")], k, "rec_rank")
    return ranked.join(items, "item").join(users, "user").select(
        "user_id", "seed_x", "seed_y", "score",
        F.col("rec_rank").cast("int"))


def region_recommendations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each user, the k exclusive regions they have not visited that suit
    them best, learned from all users' visits."""
    return recommended_regions(_visits(Run(spark, data_dir)).checkpoint(eager=True), k)


def hidden_region_ranks(visits: DataFrame, k: int = 10) -> DataFrame:
    """Hide the newest region of each user with several, and look for it in two lists of k
    regions made from the other visits: user_id, seed_x, seed_y, popular_rank, model_rank.

    The popular list goes by the number of visitors, the other one is learned.  Neither
    names a region that the user still has.  A rank is null where the list lacks the
    hidden region.  Of regions first visited together the one with the greatest seed is hidden.
    """
    region = ["seed_x", "seed_y"]
    newest = visits.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.max(F.struct("first_arrival", *region)).alias("newest")).where("n > 1")
    hidden = newest.select("user_id", "newest.seed_x", "newest.seed_y").checkpoint(eager=True)
    seen = visits.join(hidden, ["user_id", *region], "left_anti").checkpoint(eager=True)
    if hidden.isEmpty():
        return hidden.select("*", *[F.lit(None).cast("int").alias(f"{name}_rank") for name in ("popular", "model")])
    popular = rank_in_order(seen.groupBy(*region).agg(F.count(F.lit(1)).alias("n_users")).withColumn("_all", F.lit(0)),
                            "_all", [F.desc("n_users"), *map(F.asc, region)], "place").select(*region, "place")
    # A region moves up by one for each better placed region that the user has.
    own = seen.join(popular, region).select("user_id", F.col("place").alias("own_place"))
    by_users = (hidden.join(popular, region).join(own, "user_id").groupBy("user_id", "place")
                .agg(F.count_if(F.col("own_place") < F.col("place")).alias("better"))
                .select("user_id", (F.col("place") - F.col("better")).cast("int").alias("popular_rank")).where(F.col("popular_rank") <= k))
    learned = recommended_regions(seen, k).select("user_id", *region, F.col("rec_rank").alias("model_rank"))
    return hidden.join(by_users, "user_id", "left").join(learned, ["user_id", *region], "left").select(
        "user_id", *region, "popular_rank", "model_rank")


def region_recommendation_backtest(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """How well recommendations find each user's newest region, beside a list of popular regions.

    The share of hidden regions that each list finds is written to ``report_dir`` (a new
    folder under the checkpoint root when not given)."""
    ranks = hidden_region_ranks(_visits(Run(spark, data_dir)).checkpoint(eager=True)).checkpoint(eager=True)
    ranks.agg(F.count(F.lit(1)).alias("hidden"), *[F.avg(F.col(f"{name}_rank").isNotNull().cast("int")).alias(f"{name}_share")
                                                  for name in ("popular", "model")]).write.mode("overwrite").json(
        report_dir or scratch_path(spark, "recommendation-backtest"))
    return ranks


def activity_recommendations(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Complete the region-by-activity matrix of notes with implicit ALS:
    the top activities per region and the top regions per activity, each
    excluding pairs already noted."""
    run = Run(spark, data_dir)
    notes = places_op.clean_notes(run.table("activity_notes"))
    prof = places_op.region_activity_profile(run.regions("exclusive", "one"), notes).checkpoint(eager=True)
    regions = _index(prof, ["seed_x", "seed_y"], "item")
    acts = _index(prof, ["activity"], "act")
    data = (prof.join(regions, ["seed_x", "seed_y"]).join(acts, "activity")
            .select("item", "act", F.col("n_notes").cast("float").alias("rating")))
    model = ALS(implicitPrefs=True, rank=5, maxIter=10, regParam=0.1, alpha=10.0, seed=7,
                userCol="item", itemCol="act", ratingCol="rating", coldStartStrategy="drop").fit(data)
    seen = data.select("item", "act")
    for_region = top_unseen_candidates(model, seen, "user", k)
    for_act = top_unseen_candidates(model, seen, "item", k)
    a = places_op.top_per_group(for_region, "item",
                                [F.desc("score"), F.asc("act")], k, "rank").withColumn("kind", F.lit("activity_for_region"))
    b = places_op.top_per_group(for_act, "act",
                                [F.desc("score"), F.asc("item")], k, "rank").withColumn("kind", F.lit("region_for_activity"))
    return (a.unionByName(b).join(regions, "item").join(acts, "act")
            .select("kind", "seed_x", "seed_y", "activity", "score", F.col("rank").cast("int")))
