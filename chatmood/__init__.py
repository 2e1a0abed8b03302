"""chatmood: a Spark-native engine for the mood and activity of live-chat streams.

The package decodes and validates landed chat records, deduplicates them,
cleans their text, scores each text with two lexicon methods written as
Spark joins and aggregations, fuses the two labels, and answers dashboard,
trend, audience, log-mining and labeling questions on top of the result.
Every function takes and returns DataFrames, so the same code serves batch
tables and Structured Streaming micro-batches.

Layout:
  functions/  Column -> Column helpers (text cleaning, time, labels)
  sources/    explicit schemas and readers of the landed tables and logs
  operators/  DataFrame -> DataFrame jobs (decode, dedup, scoring, reports)
  streaming/  Structured Streaming jobs built from the same operators
  plans/      one function per named query, taking (spark, folder)
"""

__version__ = "0.1.0"
