"""Trade-plan jobs: latest plan views, sizing, sections, recommendations and outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.numeric import round_half_even
from marketlens.functions.tickers import strict_ticker
from marketlens.functions.timeutil import AsOf, as_of_column, day_after_last
from marketlens.jobs.bars import load_panel
from marketlens.operators import evaluation as ev
from marketlens.operators import scoring
from marketlens.operators.joins import latest_sentiment, next_session_after
from marketlens.operators.news_text import news_summary
from marketlens.plans import reports
from marketlens.plans.scanners import gap_scan
from marketlens.sources import plans as plan_src
from marketlens.sources.caps import band, caps_in_millions, latest_caps
from marketlens.sources.news import in_window, with_strict_ticker
from marketlens.sources.tables import read_table


def _plans(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "trade_plans")


def _latest_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    return plan_src.latest_plain_plan(_plans(spark, base_dir))


def _news(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "news_items")


def _news_as_of(news: DataFrame, as_of: AsOf):
    return as_of_column(as_of, day_after_last(news.where(F.col("ts").isNotNull()), "ts"))


def scan_latest_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the latest plain plan file, chosen by the date in its name."""
    return _latest_plan(spark, base_dir).select("plan_date", "ticker", "close", "score", "ml_prob")


def swing_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest plan as report rows."""
    return reports.swing_report(_latest_plan(spark, base_dir)).drop("date")


def top_n(spark: SparkSession, base_dir: str, n: int = 12) -> DataFrame:
    """Latest plan rows by (score, ml_prob) descending; ``n = 0`` keeps all."""
    ordered = _latest_plan(spark, base_dir).orderBy(
        F.col("score").desc_nulls_last(), F.col("ml_prob").desc_nulls_last(), F.col("ticker").asc()
    ).select("ticker", "score", "ml_prob")
    return ordered.limit(n) if n else ordered


def top_n_per_day(spark: SparkSession, base_dir: str, days: int = 30, n: int = 10) -> DataFrame:
    """Per date over the last ``days`` dates before the final one, the top ``n`` by probability."""
    rows = plan_src.plain_plans(_plans(spark, base_dir)).select(
        F.col("plan_date").alias("date"), "ticker", F.col("ml_prob").alias("prob")
    )
    return top_per_day(rows, days, n)


def top_per_day(rows: DataFrame, days: int, n: int, score: str = "prob") -> DataFrame:
    """Keep each of the last ``days`` dates before the final date, and its top ``n`` rows.

    The last dates are a top-k over the distinct dates (a per-partition top-k
    and a small merge); the per-date ranking is a window partitioned by date.
    """
    dates = rows.select("date").distinct()
    final = dates.select(F.max("date")).scalar()
    kept = dates.orderBy(F.col("date").desc()).limit(days + 1).where(F.col("date") < final)
    w = Window.partitionBy("date").orderBy(F.col(score).desc_nulls_last(), F.col("ticker").asc())
    return (
        rows.join(kept, "date", "left_semi")
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .withColumn("rank", F.col("rank").cast("int"))
    )


def blend_scores(spark: SparkSession, base_dir: str, weight: float = 0.35) -> DataFrame:
    """Edge-mode blend of plan probability and sentiment."""
    return _plans(spark, base_dir).select(
        "plan_file", "ticker", scoring.blend_edge(F.col("ml_prob"), F.col("sentiment"), weight).alias("edge")
    )


def size_equal_capital(spark: SparkSession, base_dir: str, capital_total: float = 3000.0,
                       top_n: int = 12) -> DataFrame:
    """Equal-capital quantities for the latest plan."""
    budget = capital_total / max(1, top_n)
    return scoring.size_equal_capital(_latest_plan(spark, base_dir), budget).select(
        "ticker", "close", "qty", "capital"
    )


def ranked_sections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Swing and per-tier sections of the latest plan."""
    caps = latest_caps(read_table(spark, base_dir, "market_caps"))
    return reports.ranked_sections(_latest_plan(spark, base_dir), caps)


def latest_headline(spark: SparkSession, base_dir: str, as_of: AsOf = None, hours: float = 96.0) -> DataFrame:
    """Latest plan rows with the newest recent headline in place of the placeholder."""
    news = _news(spark, base_dir)
    rows = reports.swing_report(_latest_plan(spark, base_dir))
    out = reports.with_latest_headline(rows, news, _news_as_of(news, as_of), hours)
    return out.select("ticker", "headline", "source")


def attach_tagged_news(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest plan rows with the newest headline (any time), the plan day's sentiment and has_news."""
    plan = _latest_plan(spark, base_dir)
    newest = reports.newest_headline_any_time(_news(spark, base_dir))
    store = latest_sentiment(read_table(spark, base_dir, "daily_sentiment"))
    scores = store.select(F.col("date").alias("plan_date"), "ticker", F.col("sentiment").alias("_s"))
    df = plan.join(newest, "ticker", "left").join(scores, ["plan_date", "ticker"], "left")
    found = F.col("_newest").isNotNull()
    return df.select(
        "ticker",
        F.col("_newest").alias("headline"),
        F.when(found, F.lit("rss")).alias("source"),
        F.col("_s").alias("sentiment"),
        found.alias("has_news"),
    )


def news_recommend(spark: SparkSession, base_dir: str) -> DataFrame:
    """STRONG BUY / WATCH / IGNORE for the latest plan from probability and keyword score."""
    rows = _latest_plan(spark, base_dir).select("ticker", reports.prob_pct(F.col("ml_prob")).alias("prob_pct"))
    return reports.recommend(rows, _news(spark, base_dir)).select("ticker", "prob_pct", "news_score", "action")


def enrich_plan(spark: SparkSession, base_dir: str, as_of: AsOf = None, hours: float = 96.0) -> DataFrame:
    """The latest plan with each ticker's recent news summary attached."""
    news = _news(spark, base_dir)
    as_of_ts = _news_as_of(news, as_of)
    recent = in_window(with_strict_ticker(news), as_of_ts, hours, upper_bound=False)
    summary = news_summary(recent).withColumnRenamed("sentiment", "_news_sentiment")
    df = _latest_plan(spark, base_dir).join(summary, "ticker", "left")
    return df.select(
        "ticker", "close", "score", "ml_prob",
        F.coalesce(round_half_even(F.col("_news_sentiment"), 2), F.lit(0.0)).alias("news_sentiment"),
        F.coalesce(F.col("label"), F.lit("none")).alias("news_label"),
        F.coalesce(F.col("headline_sample"), F.lit("")).alias("news_headline"),
    )


def union_tracks(spark: SparkSession, base_dir: str, as_of: AsOf = None) -> DataFrame:
    """Swing rows of the latest plan and gap-scan rows in one report layout."""
    panel = load_panel(spark, base_dir)
    as_of_ts = as_of_column(as_of, day_after_last(panel, "date"))
    gaps = gap_scan(panel, latest_caps(read_table(spark, base_dir, "market_caps")),
                    _news(spark, base_dir), as_of_ts)
    return reports.union_tracks(reports.swing_report(_latest_plan(spark, base_dir)), gaps)


def spike_report(spark: SparkSession, base_dir: str, as_of: AsOf = None) -> DataFrame:
    """The spike half of the daily report: the daily run's gap candidates with caps, news and sentiment."""
    news = _news(spark, base_dir)
    gaps = gap_scan(load_panel(spark, base_dir), latest_caps(caps_in_millions(read_table(spark, base_dir, "market_caps"))), news,
                    as_of_column(as_of, news.select(F.max("ts")).scalar()), max_price=50.0, max_cap=5000.0, min_gap=0.02, top=50)
    store = read_table(spark, base_dir, "daily_sentiment")
    return reports.spike_rows(gaps, news, latest_sentiment(store.withColumn("ticker", strict_ticker("ticker"))))


def combined_report(spark: SparkSession, base_dir: str, as_of: AsOf = None) -> DataFrame:
    """The next-day report: both tracks, caps and bands, recent headline, stored sentiment, action."""
    panel = load_panel(spark, base_dir)
    news = _news(spark, base_dir)
    as_of_ts = as_of_column(as_of, day_after_last(panel, "date"))
    caps = latest_caps(caps_in_millions(read_table(spark, base_dir, "market_caps")))
    gaps = gap_scan(panel, caps, news, as_of_ts, max_price=50.0, max_cap=5000.0, min_gap=0.02, top=50)
    swing = reports.with_latest_headline(reports.swing_report(_latest_plan(spark, base_dir)), news, as_of_ts)
    rows = reports.fill_headlines(reports.union_tracks(swing, gaps), news, as_of_ts)
    store = latest_sentiment(read_table(spark, base_dir, "daily_sentiment"))
    scores = store.select("date", "ticker", F.col("sentiment"))
    df = (
        rows.join(caps.select("ticker", "market_cap_m", "sector"), "ticker", "left")
        .withColumn("cap_band", band(F.col("market_cap_m")))
        .join(scores, ["date", "ticker"], "left")
        .withColumn("has_news", F.col("headline").isNotNull() & (F.col("headline") != reports.PLACEHOLDER_HEADLINE))
    )
    return reports.recommend(df, news).select(
        "track", "ticker", "date", "label", "prob_pct", "exp_move_pct", "side", "entry", "tp", "sl",
        "headline", "source", "market_cap_m", "sector", "cap_band", "sentiment", "has_news",
        "news_score", "action",
    )


def _plan_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct plain-plan picks (date, ticker, close, prob) with the next session's bar."""
    panel = load_panel(spark, base_dir)
    picks = plan_src.plain_plans(_plans(spark, base_dir)).select(
        F.col("plan_date").alias("date"), "ticker", "close", "ml_prob"
    )
    picks = next_session_after(panel, picks, "date")
    exits = panel.select(
        "ticker", F.col("date").alias("next_date"), F.col("close").alias("next_close"),
        F.col("high").alias("next_high"), F.col("low").alias("next_low"),
    )
    return picks.join(exits, ["ticker", "next_date"], "left")


def _labelled_plan_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per (plan date, ticker), highest ml_prob kept, with y from the next session close."""
    df = _plan_outcomes(spark, base_dir)
    w = Window.partitionBy("date", "ticker").orderBy(F.col("ml_prob").desc(), F.col("close").desc())
    df = df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    return df.where(F.col("next_close").isNotNull()).select(
        F.col("ml_prob").alias("prob"), (F.col("next_close") > F.col("close")).cast("int").alias("y")
    )


def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact ROC area of plan probabilities against next-session rises."""
    return ev.roc_auc(_labelled_plan_rows(spark, base_dir))


def threshold_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy at 0.5, coverage and hit rate at 0.55 of plan probabilities."""
    return ev.threshold_metrics(_labelled_plan_rows(spark, base_dir))


def bracket_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next-bar bracket exits (stop -2% first, target +6%) for plain plan picks."""
    df = _plan_outcomes(spark, base_dir).select(
        "date", "ticker", "close", "next_close", "next_high", "next_low"
    ).distinct()
    return ev.bracket_exit(df).select("date", "ticker", "close", "exit_price", "exit_kind", "ret", "pnl")


def plan_trades(spark: SparkSession, base_dir: str, exit_mode: str = "session") -> DataFrame:
    """Every plan's trades priced at the exit close, latest plan file per (trade_date, ticker).

    ``exit_mode`` is 'session' (the first panel session after the trade date),
    'calendar' (the next calendar day, which has no bar on weekends) or 'same_day'.
    """
    panel = load_panel(spark, base_dir)
    plans = plan_src.plan_versions(_plans(spark, base_dir)).select(
        F.col("plan_date").alias("trade_date"), "ticker",
        F.coalesce(F.col("buy_price"), F.col("close")).alias("buy"), "qty", "capital", "version",
    )
    plans = ev.latest_version(plans, ["trade_date", "ticker"], F.col("version")).drop("version")
    if exit_mode == "session":
        plans = next_session_after(panel, plans, "trade_date")
    elif exit_mode == "calendar":
        plans = plans.withColumn("next_date", F.date_add(F.col("trade_date"), 1))
    elif exit_mode == "same_day":
        plans = plans.withColumn("next_date", F.col("trade_date"))
    else:
        raise ValueError(f"unknown exit mode {exit_mode!r}")
    return ev.realized_trades(plans, panel)


def realized_pnl_ledger(spark: SparkSession, base_dir: str, exit_mode: str = "session") -> DataFrame:
    """The trade ledger: plan trades priced at the next session close, one row per (trade_date, ticker)."""
    return plan_trades(spark, base_dir, exit_mode)


def trade_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Realised plan trades summarised per trade date and overall (null trade_date)."""
    return ev.trade_summary(plan_trades(spark, base_dir)).select(
        "trade_date", F.col("trades").cast("bigint"), "win_rate", "mean_ret", "total_pnl",
        F.col("null_returns").cast("bigint"),
    )
