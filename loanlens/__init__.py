"""loanlens: mortgage lending and servicing analytics on Spark.

The library turns raw loan applications, underwriting conditions, weekly
market rates and monthly servicing tapes into published facts, dashboard
tables, servicing-right valuations and data-quality audits. Every operator is
a function from DataFrames to a DataFrame, so Catalyst plans the whole chain.

Packages:
    functions  shared column expressions, parameters and the business calendar
    sources    typed table loading, CSV export, the published warehouse
    operators  per-loan derivations, joins, time series, servicing, quality
    plans      the views, dashboard sheets, analyses and reports built on them
    streaming  incremental servicing-tape ingestion
"""

from loanlens.session import build_session

__all__ = ["build_session"]
