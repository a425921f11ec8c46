"""Per-ticker rolling indicators over the clean daily panel.

Frames count rows, not days, and include the current row. A value is defined
only once its frame holds the full number of bars, so every rolling expression
is guarded by the bar number ``bar`` (1-based row number per ticker).

All expressions share the window ``partitionBy(ticker).orderBy(date)``; Spark
evaluates them in one Window operator after one hash exchange on ticker, which
the panel's own deduplication already provides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.numeric import round_half_even


def by_ticker() -> Window:
    """The one window every per-ticker indicator uses."""
    return Window.partitionBy("ticker").orderBy("date")


SWING_FEATURES = ("close", "ret1", "ret5", "ma5", "ma10", "ma20", "std20", "vol20", "rsi14")
ATR_FEATURES = ("close", "ret1", "ret5", "ma20", "vol20", "atr14")
FACTOR_FEATURES = ("close", "vratio", "ret5", "dist_to_hh", "trend_up", "atr14", "avgvol20")


def trailing(n: int) -> Window:
    """The current bar and the n-1 bars before it."""
    return by_ticker().rowsBetween(-(n - 1), 0)


def _null() -> Column:
    return F.lit(None).cast("double")


def with_bar_number(df: DataFrame) -> DataFrame:
    return df if "bar" in df.columns else df.withColumn("bar", F.row_number().over(by_ticker()))


def _need(bars: int, value: Column) -> Column:
    return F.when(F.col("bar") >= bars, value).otherwise(_null())


def add_returns(df: DataFrame) -> DataFrame:
    """ret1 and ret5: close over the close k rows earlier, minus one."""
    df = with_bar_number(df)
    return df.withColumns({
        "ret1": F.col("close") / F.lag("close", 1).over(by_ticker()) - 1,
        "ret5": F.col("close") / F.lag("close", 5).over(by_ticker()) - 1,
    })


def add_moving_averages(df: DataFrame, windows: tuple[int, ...] = (5, 10, 20, 50)) -> DataFrame:
    """ma_n of close, avgvol20 of volume and trend_up = ma20 > ma50."""
    df = with_bar_number(df)
    cols = {f"ma{n}": _need(n, F.avg("close").over(trailing(n))) for n in windows}
    cols["avgvol20"] = _need(20, F.avg("volume").over(trailing(20)))
    df = df.withColumns(cols)
    if "ma20" in df.columns and "ma50" in df.columns:
        df = df.withColumn(
            "trend_up",
            F.when(F.col("ma20").isNull() | F.col("ma50").isNull(), F.lit(None).cast("int"))
            .otherwise((F.col("ma20") > F.col("ma50")).cast("int")),
        )
    return df


def add_volatility(df: DataFrame) -> DataFrame:
    """std20 of close (from bar 20) and vol20, the std of ret1 (from bar 21)."""
    df = add_returns(df) if "ret1" not in df.columns else df
    return df.withColumns({
        "std20": _need(20, F.stddev_samp("close").over(trailing(20))),
        "vol20": _need(21, F.stddev_samp("ret1").over(trailing(20))),
    })


def add_rsi(df: DataFrame, n: int = 14) -> DataFrame:
    """Simple-mean RSI: first value at bar n + 1; a flat stretch gives 0."""
    df = with_bar_number(df)
    diff = F.col("close") - F.lag("close", 1).over(by_ticker())
    df = df.withColumn("_diff", diff)
    up = F.avg(F.greatest(F.col("_diff"), F.lit(0.0))).over(trailing(n))
    down = F.avg(F.greatest(-F.col("_diff"), F.lit(0.0))).over(trailing(n))
    rsi = F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + up / (down + F.lit(1e-9)))
    return df.withColumn(f"rsi{n}", _need(n + 1, rsi)).drop("_diff")


def add_atr(df: DataFrame, n: int = 14) -> DataFrame:
    """Simple-mean average true range; bar 1 uses high - low; null high/low gives null."""
    df = with_bar_number(df)
    prev = F.lag("close", 1).over(by_ticker())
    hl = F.col("high") - F.col("low")
    tr = F.when(F.col("high").isNull() | F.col("low").isNull(), _null()).otherwise(
        F.greatest(hl, F.abs(F.col("high") - prev), F.abs(F.col("low") - prev))
    )
    df = df.withColumn("_tr", tr)
    frame = trailing(n)
    atr = F.when(F.count("_tr").over(frame) == n, F.avg("_tr").over(frame)).otherwise(_null())
    return df.withColumn(f"atr{n}", _need(n, atr)).drop("_tr")


def add_distance_to_high(df: DataFrame, lookback: int = 252, min_bars: int = 60) -> DataFrame:
    """close / trailing max close - 1, defined from bar ``min_bars``."""
    df = with_bar_number(df)
    return df.withColumn(
        "dist_to_hh", _need(min_bars, F.col("close") / F.max("close").over(trailing(lookback)) - 1)
    )


def add_volume_ratio(df: DataFrame) -> DataFrame:
    """volume / (20-bar mean volume + 1e-9), from bar 20."""
    df = with_bar_number(df)
    return df.withColumn(
        "vratio", _need(20, F.col("volume") / (F.avg("volume").over(trailing(20)) + F.lit(1e-9)))
    )


def add_next_label(df: DataFrame) -> DataFrame:
    """next_close from the ticker's next row; y = 1 on a strict rise; both null on the last row."""
    df = df.withColumns({
        "next_close": F.lead("close", 1).over(by_ticker()),
        "label_date": F.lead("date", 1).over(by_ticker()),
    })
    return df.withColumn(
        "y",
        F.when(F.col("next_close").isNull(), F.lit(None).cast("int"))
        .otherwise((F.col("next_close") > F.col("close")).cast("int")),
    )


def swing_features(panel: DataFrame, labelled_only: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Model rows for the swing model; the unlabelled last bar is kept unless ``labelled_only``.

    ``keep`` names extra panel columns to carry through.
    """
    extra = tuple(keep)
    df = add_returns(panel)
    df = add_moving_averages(df, windows=(5, 10, 20))
    df = add_volatility(df)
    df = add_rsi(df)
    df = add_next_label(df)
    complete = F.lit(True)
    for c in SWING_FEATURES:
        complete = complete & F.col(c).isNotNull()
    if labelled_only:
        complete = complete & F.col("y").isNotNull()
    return df.where(complete).select("ticker", "date", *SWING_FEATURES, "next_close", "y", *extra)


def atr_features(panel: DataFrame) -> DataFrame:
    """Model rows for the ATR plan; the last bar is kept with a null label."""
    df = add_returns(panel)
    df = add_moving_averages(df, windows=(20,))
    df = add_volatility(df)
    df = add_atr(df)
    df = add_next_label(df)
    keep = F.lit(True)
    for c in ATR_FEATURES:
        keep = keep & F.col(c).isNotNull()
    return df.where(keep).select("ticker", "date", *ATR_FEATURES, "y")


def factor_rows(panel: DataFrame, trend_places: int | None = None) -> DataFrame:
    """The factor preset per bar: close, vratio, ret5, dist_to_hh, trend_up, atr14, avgvol20.

    With ``trend_places`` two means that are equal at so many places are no trend.
    """
    df = add_returns(panel)
    df = add_moving_averages(df, windows=(20, 50))
    df = add_volume_ratio(df)
    df = add_distance_to_high(df)
    df = add_atr(df)
    if trend_places is not None:
        above = round_half_even("ma20", trend_places) > round_half_even("ma50", trend_places)
        df = df.withColumn("trend_up", above.cast("int"))
    return df.select("ticker", "date", *FACTOR_FEATURES)


def latest_complete(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Each ticker's latest row where every named column is non-null, however old."""
    keep = F.lit(True)
    for c in columns:
        keep = keep & F.col(c).isNotNull()
    w = Window.partitionBy("ticker").orderBy(F.col("date").desc())
    return (
        df.where(keep)
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )


def latest_snapshot(panel: DataFrame) -> DataFrame:
    """Each ticker's last complete factor row."""
    return latest_complete(factor_rows(panel), FACTOR_FEATURES)


def last_bar(df: DataFrame) -> DataFrame:
    """Each ticker's last row, flagged on the ascending window without another sort."""
    df = with_bar_number(df)
    return (
        df.withColumn("_next", F.lead("date", 1).over(by_ticker()))
        .where(F.col("_next").isNull())
        .drop("_next")
    )
