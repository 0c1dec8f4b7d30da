"""claimkit: cleaning and analysis of raw insurance-claim extracts on Spark.

The package turns dirty claim rows (every field delivered as text) into a
typed, de-duplicated clean table and reports on claims, fraud and
customers.  Every operator is a lazy DataFrame or Column transformation
built from Spark's own functions, so Catalyst plans and distributes the
work; nothing is collected to the driver.

Layout:
    functions/  Column -> Column standardisers and the insurance rules
    sources/    readers for claim tables and raw broker CSV lines
    operators/  generic row, profiling, report, sketch, graph and model operators
    plans/      the staged -> clean layers, audits, incremental loads, publishing
    streaming/  Structured Streaming versions of the cleaning and reports
    jobs        one entry point per named job, taking (spark, data_dir)
"""

__version__ = "0.1.0"
