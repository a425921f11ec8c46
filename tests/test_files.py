"""Raw file readers: files written here are read back exactly, dirty rows included."""

from __future__ import annotations

import datetime as dt
import os

from marketlens.sources import files
from marketlens.sources.bars import clean_panel


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as f:
        f.write(text)


def test_bar_files_each_layout_with_its_own_schema(spark, scratch):
    landing = f"{scratch}/bars"
    # Made-up prices in the two landed layouts, with a junk second header and a comma in a close.
    _write(landing, "ABC.AX_ohlc.csv", "date,open,high,low,close,volume\n"
                                       "2025-01-02,1.0,1.2,0.9,1.1,1000\n2025-01-03,1.1,1.3,1.0,1.2,0\n")
    _write(landing, "cache_ABC.AX_ohlc.csv", "date,open,high,low,close,volume\n2025-01-03,1.1,1.3,1.0,1.25,0\n")
    _write(landing, "360.csv", "date,close,volume\n,360,360\n2025-01-02,\"1,234.5\",7\n2025-01-03,bad,1\n")
    _write(landing, "EMPTY.csv", "")
    rows = files.read_bar_files(spark, landing)
    got = sorted((r["source_file"], r["ticker"], str(r["date"]), r["open"], r["close"], r["volume"])
                 for r in rows.collect())
    assert got == sorted([
        ("ABC.AX_ohlc.csv", "ABC.AX", "2025-01-02", 1.0, 1.1, 1000.0),
        ("ABC.AX_ohlc.csv", "ABC.AX", "2025-01-03", 1.1, 1.2, 0.0),
        ("cache_ABC.AX_ohlc.csv", "ABC.AX", "2025-01-03", 1.1, 1.25, 0.0),
        ("360.csv", "360", "None", None, 360.0, 360.0),  # junk header row: dropped later for its null date
        ("360.csv", "360", "2025-01-02", None, 1234.5, 7.0),
        ("360.csv", "360", "2025-01-03", None, None, 1.0),
    ])
    panel = {(r["ticker"], str(r["date"])): r["close"] for r in clean_panel(rows).collect()}
    assert panel[("360", "2025-01-02")] == 1234.5 and ("360", "2025-01-03") not in panel
    assert set(panel) >= {("ABC", "2025-01-02"), ("ABC", "2025-01-03")}


def test_intraday_files(spark, scratch):
    landing = f"{scratch}/intraday"
    _write(landing, "QX1.AX.csv", "Timestamp,Close,Volume\n2025-08-28T00:10:00Z,1.5,100\n"
                                  "2025-08-28T00:11:00Z,,5\nnot a time,1.6,1\n")
    _write(landing, "ABC.csv", "Date,Close\n2025-08-28 01:00:00,2.0\n")
    got = sorted((r["ticker"], r["ts"], r["close"], r["volume"]) for r in files.read_intraday_files(spark, landing).collect())
    assert got == [("ABC", dt.datetime(2025, 8, 28, 1, 0), 2.0, None), ("QX1", dt.datetime(2025, 8, 28, 0, 10), 1.5, 100.0)]


def test_rss_items(spark, scratch):
    # A made-up feed: a weekday-prefixed time with an offset, an item with only an updated time,
    # an untitled item, and one without any time.
    _write(scratch, "feed.xml", """<?xml version="1.0"?>
<rss><channel><title>Example</title>
<item><title> QX1 wins contract </title><link>https://News.Example.com/a?id=1</link>
  <description>Big deal</description><category>mining</category><category>asx</category>
  <pubDate>Tue, 2 Sep 2025 08:15:00 +1000</pubDate></item>
<item><title>Update only</title><link>not a url</link><updated>2025-09-01T10:00:00Z</updated></item>
<item><title>  </title><pubDate>Tue, 2 Sep 2025 08:15:00 +1000</pubDate></item>
<item><title>No time</title></item>
</channel></rss>""")
    news = files.feed_items_to_news(files.read_feed_items(spark, f"{scratch}/feed.xml"))
    got = {r["headline"]: r for r in news.collect()}
    assert set(got) == {"QX1 wins contract", "Update only"}
    first = got["QX1 wins contract"]
    assert first["ts"] == dt.datetime(2025, 9, 1, 22, 15)
    assert (first["source"], first["domain"]) == ("news.example.com", "news.example.com")
    assert first["match_text"] == "QX1 wins contract Big deal mining asx"
    assert got["Update only"]["source"] == "rss" and got["Update only"]["ts"] == dt.datetime(2025, 9, 1, 10, 0)
