"""rafflecast: sales analytics and forecasting for raffle campaigns, built on Spark DataFrames.

Campaigns ("editions") sell tickets up to a fixed closing date. The package
consolidates physical and online sales, turns each campaign's history into a
normalised progress curve, searches and fits polynomial models for many
forecast requests at once, adds subscription ("membership") sales and
publishes day-by-day forecasts as typed tables.

Layout:
  sources/    readers and writers (parquet tables, CSV, JDBC, published tables)
  functions/  column expressions (date parsing, day keys, polynomial terms)
  operators/  DataFrame -> DataFrame building blocks (curves, extracts, models)
  plans/      end-to-end jobs that read a folder of tables and return results
  streaming/  incremental and Structured Streaming variants of the jobs
"""

__version__ = "0.1.0"
