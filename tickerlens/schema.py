"""Column names, file headers and table schemas shared by every job.

Internally a quote is described with short English column names; the
delivered CSV files and the stored report documents use Chinese labels, which
are translated only at the file boundary.
"""

from __future__ import annotations

from pyspark.sql import types as T

NAME = "name"
PRICE = "price"
TRADES = "trades_7d"
CHANGE_PCT = "change_pct"
CHANGE_AMOUNT = "change_amount"
TRADE_DATE = "trade_date"
FEED = "feed"
RECEIVED_AT = "received_at"

MEASURES = (PRICE, TRADES, CHANGE_PCT, CHANGE_AMOUNT)

# Quote CSV header labels, in the order the files are written:
# name, price (yuan), trades in seven days, change percent, change amount (yuan).
CSV_HEADERS = ("基金/股票名称", "盘价 (元)", "七天内交易次数", "涨跌百分比 (%)", "涨跌金额 (元)")
CSV_COLUMNS = (NAME, PRICE, TRADES, CHANGE_PCT, CHANGE_AMOUNT)
HEADER_OF = dict(zip(CSV_COLUMNS, CSV_HEADERS))

# Keys of the gain-pick records document: name, and total change percent.
RECORD_NAME_KEY = "基金/股票名称"
RECORD_GAIN_KEY = "总涨跌百分比"

QUOTES_SCHEMA = T.StructType(
    [
        T.StructField(NAME, T.StringType()),
        T.StructField(TRADE_DATE, T.DateType()),
        T.StructField(PRICE, T.FloatType()),
        T.StructField(TRADES, T.IntegerType()),
        T.StructField(CHANGE_PCT, T.FloatType()),
        T.StructField(CHANGE_AMOUNT, T.FloatType()),
        T.StructField(FEED, T.StringType()),
        T.StructField(RECEIVED_AT, T.TimestampType()),
    ]
)
QUOTE_COLUMNS = tuple(QUOTES_SCHEMA.fieldNames())

FILE_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

# The eight report documents of one batch run: file name (without .json),
# document shape, and the value columns written after the name.
REPORTS = (
    ("fundStockHighTrade", "pairs"),
    ("fundStockPriceChange", "pairs"),
    ("averagePrice", "map"),
    ("weekPriceChange", "nested"),
    ("tradeDaysPrice", "pairs"),
    ("highVolumeRecommendation", "pairs"),
    ("stablePriceRecommendation", "pairs"),
    ("weeklyUpwardTrendRecommendation", "records"),
)
REPORT_SHAPES = dict(REPORTS)
