"""Core screening logic, implemented as lazy DataFrame transformations.

``facts`` aggregates each source to one row per ticker, ``validation`` identifies tickers that
cannot be screened, ``features`` scales and rounds the facts, ``valuation`` and ``rules`` compute
valuations and scores, and ``assessment`` composes these steps into a pipeline.
"""
