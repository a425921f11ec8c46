"""Model-driven plans and backtests: swing plan, tomorrow's picks, ATR plan, factor plan.

Feature rows are computed once per job, on one exchange by ticker, and stored in the order
of their dates; the fit and the scoring then read what they need of them. Ranking, sizing
and exits are window, join and column operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.numeric import round_half_even
from marketlens.operators import indicators as ind
from marketlens.operators import model as mdl
from marketlens.operators import scoring
from marketlens.operators.evaluation import bracket_exit
from marketlens.operators.joins import attach_sentiment, next_bar
from marketlens.operators.screens import eligible_tickers, keep_eligible, panel_max_date
from marketlens.session import cut_lineage, store_rows
from marketlens.sources.caps import FACTOR_TIERS, band


def swing_rows(panel: DataFrame) -> DataFrame:
    """Swing feature rows of eligible tickers, with each row's label date (next bar's date)."""
    feats = ind.swing_features(panel, keep=("label_date",))
    return keep_eligible(feats, eligible_tickers(panel))


def train_by_label_date(rows: DataFrame, cutoff: Column) -> DataFrame:
    return rows.where(F.col("y").isNotNull() & (F.col("label_date") <= cutoff))


def fit_swing_model(panel: DataFrame, cutoff_days: int = 35,
                    settings: mdl.TreeSettings = mdl.TreeSettings(), rows: DataFrame | None = None) -> mdl.DirectionModel:
    """The direction model on eligible tickers' rows whose label date is at most max date - ``cutoff_days``.

    ``rows`` passes already computed swing rows of the panel.
    """
    rows = store_rows(swing_rows(panel), "date") if rows is None else rows
    cutoff = F.date_sub(panel_max_date(panel), cutoff_days)
    return mdl.fit_direction_model(train_by_label_date(rows, cutoff), settings=settings)


def swing_holdout_metrics(panel: DataFrame, model: mdl.DirectionModel, cutoff_days: int = 35) -> DataFrame:
    """Holdout metrics of a swing model: trained rows up to the cutoff, scored rows after it."""
    rows = store_rows(swing_rows(panel), "date")
    cutoff = F.date_sub(panel_max_date(panel), cutoff_days)
    test = store_rows(mdl.predict_up_probability(model, rows.where(F.col("date") > cutoff), "prob").select("y", "prob"))
    return mdl.holdout_metrics(train_by_label_date(rows, cutoff), test)


def swing_plan(panel: DataFrame, sentiment_store: DataFrame, top: int = 12, weight: float = 0.35,
               budget: float = 250.0, cutoff_days: int = 35,
               settings: mdl.TreeSettings = mdl.TreeSettings(), model: mdl.DirectionModel | None = None) -> DataFrame:
    """Blend model probability with stored sentiment, take the top names, set levels and sizes.

    ``model`` reuses an already fitted direction model; by default one is fitted here.
    """
    rows = store_rows(swing_rows(panel), "date")
    last = panel_max_date(panel)
    if model is None:
        model = fit_swing_model(panel, cutoff_days, settings, rows=rows)
    latest = mdl.predict_up_probability(model, rows.where(F.col("date") == last), "ml_prob")
    latest = attach_sentiment(latest, sentiment_store)
    scored = latest.withColumn("score", scoring.blend_edge(F.col("ml_prob"), F.col("sentiment"), weight))
    picks = scored.orderBy(F.col("score").desc(), F.col("ml_prob").desc(), F.col("ticker").asc()).limit(top)
    # The picks feed both the median of their deviations and the levels; materialise the few rows once.
    levels = scoring.volatility_levels(cut_lineage(picks))
    sized = scoring.size_equal_capital(levels, budget)
    return sized.select(
        "date", "ticker", "close", "ml_prob", "sentiment", "score", "stop", "target1", "target2", "qty", "capital"
    )


def tomorrow_picks(panel: DataFrame, top: int = 12, budget: float = 300.0, cutoff_days: int = 35,
                   settings: mdl.TreeSettings = mdl.TreeSettings(), model: mdl.DirectionModel | None = None) -> DataFrame:
    """Top names by probability on the last session, sized with an equal per-trade budget."""
    rows = store_rows(swing_rows(panel), "date")
    last = panel_max_date(panel)
    if model is None:
        model = fit_swing_model(panel, cutoff_days, settings, rows=rows)
    latest = mdl.predict_up_probability(model, rows.where(F.col("date") == last), "ml_prob")
    picks = latest.orderBy(F.col("ml_prob").desc(), F.col("ticker").asc()).limit(top)
    return scoring.size_equal_capital(picks, budget).select("date", "ticker", "close", "ml_prob", "qty", "capital")


def atr_plan(panel: DataFrame, pooled_news: DataFrame, min_bars: int = 100, cutoff_days: int = 60,
             settings: mdl.TreeSettings = mdl.TreeSettings()) -> DataFrame:
    """Model-plus-news plan for every eligible ticker with ATR stops, targets and sizes."""
    counts = panel.groupBy("ticker").agg(F.count(F.lit(1)).alias("_bars")).where(F.col("_bars") > min_bars)
    feats = store_rows(keep_eligible(ind.atr_features(panel), counts), "date")
    last = panel_max_date(panel)
    model = mdl.fit_direction_model(
        feats.where(F.col("date") <= F.date_sub(last, cutoff_days)), features=ind.ATR_FEATURES, settings=settings
    )
    latest = ind.latest_complete(feats, ind.ATR_FEATURES)
    scored = mdl.predict_up_probability(model, latest, "ml_prob")
    news = pooled_news.select("ticker", F.col("positive_only").alias("_news"))
    scored = scored.join(news, "ticker", "left").withColumn("news_score", F.coalesce(F.col("_news"), F.lit(0.5)))
    scored = scored.withColumn("blended", scoring.blend_probability(F.col("ml_prob"), F.col("news_score")))
    sized = scoring.size_atr_risk(scored, account=100_000.0, risk_pct=0.01)
    return sized.select(
        "ticker", "date",
        round_half_even(F.col("close"), 2).alias("close"),
        round_half_even(F.col("atr14"), 2).alias("atr14"),
        round_half_even(F.col("ml_prob"), 3).alias("ml_prob"),
        round_half_even(F.col("news_score"), 3).alias("news_score"),
        round_half_even(F.col("blended"), 3).alias("blended"),
        round_half_even(F.col("stop"), 2).alias("stop"),
        round_half_even(F.col("target"), 2).alias("target"),
        "size",
    ).orderBy(F.col("blended").desc_nulls_last(), F.col("ml_prob").desc_nulls_last(), F.col("ticker").asc())


def factor_plan(panel: DataFrame, caps: DataFrame, min_bars: int = 120, min_vol: float = 20_000.0,
                per_tier: int = 10) -> DataFrame:
    """Rank tickers by factor score within cap tiers, sized by capped risk; no model."""
    eligible = eligible_tickers(panel, min_rows=min_bars, min_price=float("-inf"), min_vol=min_vol)
    last = ind.last_bar(ind.factor_rows(panel))
    rows = keep_eligible(last, eligible).join(
        caps.where(F.col("market_cap_m").isNotNull()).select("ticker", "market_cap_m"), "ticker"
    )
    rows = rows.withColumn("tier", band(F.col("market_cap_m"), FACTOR_TIERS))
    # One row per ticker, read by the percentile aggregate and by the ranking:
    # materialised once instead of recomputing the indicator pipeline for each.
    scored = scoring.factor_score(cut_lineage(rows))
    sized = scoring.size_capped_risk(scored, rating=F.col("rating"), blank_levels=False)
    w = Window.partitionBy("tier").orderBy(
        F.col("score").desc_nulls_last(), F.col("market_cap_m").desc_nulls_last(), F.col("ticker").asc()
    )
    return (
        sized.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= per_tier)
        .select("tier", "ticker", "close", "market_cap_m", "score", "rating", "stop", "target", "shares")
    )


def ranked_factor_plan(panel: DataFrame, caps: DataFrame, min_bars: int = 120, min_vol: float = 20_000.0,
                       per_tier: int = 10, places: int = 9) -> DataFrame:
    """The factor plan with ranks that float noise cannot change.

    Ratings and ranks use the score rounded to ``places``, equal means are no trend, and
    share counts round their quotients before they are cut, so reruns agree row by row.
    """
    eligible = eligible_tickers(panel, min_rows=min_bars, min_price=float("-inf"), min_vol=min_vol)
    last = ind.last_bar(ind.factor_rows(panel, trend_places=places))
    rows = keep_eligible(last, eligible).join(caps.where("market_cap_m IS NOT NULL").select("ticker", "market_cap_m"), "ticker")
    scored = scoring.factor_score(cut_lineage(rows)).withColumn("_score", round_half_even("score", places))
    scored = scored.withColumns({"rating": scoring.rating(F.col("_score")), "tier": band(F.col("market_cap_m"), FACTOR_TIERS)})
    sized = scoring.size_capped_risk(scored, rating=F.col("rating"), blank_levels=False, size_places=6)
    w = Window.partitionBy("tier").orderBy(F.desc_nulls_last("_score"), F.desc("market_cap_m"), "ticker")
    return sized.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= per_tier).select(
        "tier", "rank", "ticker", "close", "market_cap_m", "score", "rating", "stop", "target", "shares")


def scored_atr_plan(panel: DataFrame, pooled_news: DataFrame, scores: DataFrame, min_bars: int = 100) -> DataFrame:
    """The ATR plan from given probabilities (date, ticker, prob), every row ranked.

    The ranking orders one row per ticker; everything before it is spread by ticker.
    """
    counts = panel.groupBy("ticker").agg(F.count(F.lit(1)).alias("bars")).where(F.col("bars") > min_bars)
    latest = ind.latest_complete(keep_eligible(ind.atr_features(panel), counts), ind.ATR_FEATURES)
    rows = latest.join(scores.select("date", "ticker", "prob"), ["date", "ticker"]).join(
        pooled_news.select("ticker", "positive_only"), "ticker", "left")
    rows = rows.withColumn("news_score", F.coalesce("positive_only", F.lit(0.5)))
    rows = rows.withColumns({
        "blended": round_half_even(scoring.blend_probability(F.col("prob"), F.col("news_score")), 3),
        "ml_prob": round_half_even("prob", 3),
    })
    order = Window.orderBy(F.desc("blended"), F.desc("ml_prob"), "ticker")
    return scoring.size_atr_risk(rows, size_places=6).select(
        F.row_number().over(order).alias("rank"), "ticker", "date", "close", "atr14", "ml_prob", "news_score", "blended", "stop", "target", "size")


def _last_dates(panel: DataFrame, count: int, after: Column | None = None) -> DataFrame:
    """The last ``count`` distinct panel dates before the final date (optionally after a cutoff).

    A top-k over the distinct dates, so no single task orders the whole list.
    """
    dates = panel.select("date").distinct()
    if after is not None:
        dates = dates.where(F.col("date") > after)
    final = dates.select(F.max("date")).scalar()
    return dates.orderBy(F.col("date").desc()).limit(count + 1).where(F.col("date") < final)


def fixed_model_backtest(panel: DataFrame, days: int = 30, top: int = 12, cutoff_days: int = 35,
                         settings: mdl.TreeSettings = mdl.TreeSettings()) -> DataFrame:
    """One model, no refit, scored on the sessions after its cutoff; next-session returns.

    It is trained on tickers that pass the screen as of the cutoff. Every ticker with a bar on
    a session is scored: a screen taken on later bars would look ahead.
    """
    rows = store_rows(ind.swing_features(panel, keep=("label_date",)), "date")
    cutoff = F.date_sub(panel_max_date(panel), cutoff_days)
    screened = keep_eligible(train_by_label_date(rows, cutoff), eligible_tickers(panel, as_of_date=cutoff))
    model = mdl.fit_direction_model(store_rows(screened), settings=settings)
    days_df = _last_dates(panel, days, after=cutoff)
    scored = mdl.predict_up_probability(model, rows.join(days_df, "date", "left_semi"), "prob")
    w = Window.partitionBy("date").orderBy(F.col("prob").desc(), F.col("ticker").asc())
    picks = scored.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= top)
    exits = next_bar(panel, picks.select("date", "ticker", "prob", "close"))
    return exits.select(
        "date", "ticker", "prob", "close", "next_close", (F.try_divide("next_close", "close") - 1).alias("ret1d")
    )


def walk_forward_backtest(panel: DataFrame, days: int = 30, top: int = 10, budget: float = 300.0,
                          settings: mdl.TreeSettings = mdl.TreeSettings(), refit_every: int = 1) -> DataFrame:
    """Refit on history up to each of the last ``days`` sessions, pick the top names, bracket exits.

    A row trains every refit from its label date on, and no other, so nothing from after a
    pick leaks in; every ticker with a bar on a session is scored. All refits are fitted side
    by side in one job. Only their dates (at most ``days``) and models reach the driver.
    """
    rows = store_rows(ind.swing_features(panel, keep=("label_date",)), "date")
    dates = [r["date"] for r in _last_dates(panel, days).orderBy("date").collect()]
    refits = F.array(*map(F.lit, dates[::max(1, refit_every)])).cast("array<date>")
    model = mdl.fit_direction_model(
        rows.where(F.col("y").isNotNull()).withColumn("refit", F.explode(F.filter(refits, lambda day: day >= F.col("label_date")))),
        settings=settings, fit=F.col("refit"))
    own = F.array_max(F.filter(refits, lambda day: day <= F.col("date")))
    scored = mdl.predict_up_probability(model, rows.where(F.col("date").isin(dates)), "prob", fit=own).select("date", "ticker", "prob", "close")
    w = Window.partitionBy("date").orderBy(F.col("prob").desc(), F.col("ticker").asc())
    picks = scored.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= top).drop("_r")
    exits = bracket_exit(next_bar(panel, picks), budget=budget)
    return exits.select("date", "ticker", "prob", "close", "exit_price", "ret", "pnl")
