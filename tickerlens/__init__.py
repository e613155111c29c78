"""Fund and stock quote screening on Spark.

Reports summarise trading activity, prices and price changes per instrument,
rank and screen instruments, and write the results as JSON report documents
and chart-ready tables. Every job is a DataFrame-to-DataFrame function so that
Catalyst plans the whole query.
"""
